"""SQL texts and script files run from the command line.  The scripts are made up."""

import pytest

from runlens.__main__ import main
from runlens.operators.sql import split_statements


@pytest.mark.parametrize("text,expected", [
    ("SELECT 1", ["SELECT 1"]),
    (" ;; SELECT ';' ; -- a; b\n SELECT \"x;\\\"\" ;", ["SELECT ';'", "-- a; b\n SELECT \"x;\\\"\""]),
    ("SELECT `a;b` /* one; /* two; */ still; */ FROM t; /* nothing; */ ; -- end;", ["SELECT `a;b` /* one; /* two; */ still; */ FROM t"]),
    (r"SELECT r'\'; SELECT 'it\'s; fine'", [r"SELECT r'\'", r"SELECT 'it\'s; fine'"]),
    ("", []), (" -- only a note", []),
])
def test_split_statements(text, expected):
    assert split_statements(text) == expected


def test_statements_run_in_order_until_one_fails(spark, sf0001):
    text = "CREATE OR REPLACE TEMPORARY VIEW made_first AS SELECT 1 AS x; SELECT * FROM missing_table; CREATE TEMPORARY VIEW made_last AS SELECT 1"
    assert main(["sql", text, sf0001]) == 1
    assert spark.catalog.tableExists("made_first") and not spark.catalog.tableExists("made_last")
    assert main(["sql", "SELECT x FROM made_first; SELECT x + :y FROM made_first;", sf0001, "--arg", "y=1"]) == 0


def test_script_files(spark, sf0001, tmp_path):
    script = tmp_path / "views.py"
    run = lambda name="views.py": main(["file", f"{tmp_path}/", name, sf0001, "--arg", "offsetHour=3", "--result", "from_script"])
    start = "import sys\nfrom pyspark.sql import SparkSession\nspark = SparkSession.builder.getOrCreate()\n"
    make = "spark.sql(f\"SELECT '{sys.argv[1]}' AS given, %d AS edition, count(*) AS n FROM job_runs\").createOrReplaceTempView('from_script')\n"
    for edition in (1, 2):
        script.write_text(start + make % edition)
        assert run() == 0
        assert tuple(spark.table("from_script").first())[:2] == ("offsetHour=3", edition)
    script.write_text("raise ValueError('broken')")
    assert run() == 1 and run("missing.py") == 1
