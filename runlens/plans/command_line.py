"""Reports run through the command line, as a user without Python code runs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.__main__ import main
from runlens.session import new_job_dir

# Applications that still receive SQL with an unfilled placeholder.
UNFILLED_SQL = """SELECT application_id, count(DISTINCT job_run_id) AS runs, max(submitted_at) AS last_submitted_at
FROM job_runs
WHERE sql_text LIKE :marker
GROUP BY application_id"""


def unfilled_placeholders(spark: SparkSession, data_dir: str, marker: str = "%${scheduleTime}%") -> DataFrame:
    """Per application, the runs whose SQL still holds a placeholder, and the latest."""
    out = new_job_dir(spark, "unfilled_placeholders")
    code = main(["sql", UNFILLED_SQL, data_dir, "--table", "job_runs", "--arg", f"marker={marker}", "--out", out])
    if code:
        raise RuntimeError(f"the statement failed with exit code {code}")
    return spark.read.parquet(out)


# Who submits texts that hold a semicolon: a view of the SQL runs, then counts.
SEMICOLON_SCRIPT = """CREATE OR REPLACE TEMPORARY VIEW sql_runs AS
SELECT DISTINCT job_run_id, application_id, sql_text FROM job_runs WHERE job_kind = 'SQL' /* repeats; once */;
SELECT application_id, count(*) AS runs, count_if(contains(sql_text, ';')) AS with_semicolon
FROM sql_runs GROUP BY application_id;"""


def semicolon_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application, its SQL runs and those whose text holds a semicolon."""
    out = new_job_dir(spark, "semicolon_texts")
    code = main(["sql", SEMICOLON_SCRIPT, data_dir, "--table", "job_runs", "--out", out])
    if code:
        raise RuntimeError(f"the statements failed with exit code {code}")
    return spark.read.parquet(out)
