"""Following a folder tree of driver logs over several starts of the stream."""

import gzip

from runlens.session import session_with, settings


def put(tree, run, body):
    folder = tree / "applications" / "a1" / "jobs" / run / "SPARK_DRIVER"
    folder.mkdir(parents=True)
    (folder / "stderr.gz").write_bytes(body)


def test_a_session_of_its_own_leaves_the_settings_of_the_other(spark):
    name = "spark.sql.files.openCostInBytes"
    usual = spark.conf.get(name)
    own = session_with(spark, {name: "12345"})
    assert own.conf.get(name) == "12345" and spark.conf.get(name) == usual
    assert own.conf.get("spark.checkpoint.dir") == spark.conf.get("spark.checkpoint.dir")
    with settings(spark, {name: "12345"}):
        assert spark.conf.get(name) == "12345"
    assert spark.conf.get(name) == usual
