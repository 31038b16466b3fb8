"""Run SQL statements, statement lists and user PySpark functions as jobs.

The submitter wraps a SQL string into a generated driver script that calls
``spark.sql`` and prints the rows; here the statement goes straight to
``spark.sql`` with values bound as parameters, so its text reaches Spark
unchanged (newlines, quotes and backslashes included) and nothing can be
injected into generated code.
"""

from __future__ import annotations

import io
import re
import sys
import traceback
from collections.abc import Callable, Mapping, Sequence
from contextlib import redirect_stdout
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from runlens.session import ensure_checkpoint_dir

SUCCESS, FAILED = "SUCCESS", "FAILED"


def run_sql(spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """One Spark SQL statement with named parameters (``:name``) bound from ``args``.

    Parse and analysis errors propagate as Spark exceptions.  ``${...}`` in the
    text is left as it is, where Spark would put in settings and variables.
    """
    setting = "spark.sql.variable.substitute"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        return spark.sql(sql, args=dict(args) if args else None)
    finally:
        spark.conf.set(setting, usual)


def literal_query(spark: SparkSession, value: str = "Hello, Spark SQL!", name: str = "greeting") -> DataFrame:
    """An aliased constant with no FROM clause, the submitter's smoke query."""
    return run_sql(spark, f"SELECT :value AS `{name.replace('`', '``')}`", {"value": value})


# Text in which a semicolon doesn't end a statement: raw strings, strings, quoted
# names and comments to the end of the line.
_QUOTED = re.compile(
    r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|(?P<note>--(?:\\\n|[^\r\n])*)|/\*|;""", re.DOTALL
)
_COMMENT = re.compile(r"/\*|\*/")


def split_statements(text: str) -> list[str]:
    """The statements of ``text``, which semicolons separate; comments alone are none."""
    statements, start, at, blank = [], 0, 0, True
    while found := _QUOTED.search(text, at):
        blank = blank and not text[at : found.start()].strip()
        at = found.end()
        if found[0] == "/*":  # comments may hold comments
            depth = 1
            while depth and (mark := _COMMENT.search(text, at)):
                depth += 1 if mark[0] == "/*" else -1
                at = mark.end()
            at = len(text) if depth else at
        elif found[0] == ";":
            if not blank:
                statements.append(text[start : found.start()].strip())
            start, blank = at, True
        elif not found["note"]:
            blank = False
    if not blank or text[at:].strip():
        statements.append(text[start:].strip())
    return statements


def run_file(spark: SparkSession, path: str, parameters: Mapping[str, str] | None = None) -> None:
    """Run a user's PySpark script from any folder that Spark reads.

    The script finds ``parameters`` as ``name=value`` texts in ``sys.argv`` and
    gets the running session from its builder.  What it raises propagates.
    """
    source = spark.read.text(path, wholetext=True).first()[0]
    usual = sys.argv
    sys.argv = [path, *[f"{name}={value}" for name, value in (parameters or {}).items()]]
    try:
        exec(compile(source, path, "exec"), {"__name__": "__main__", "__file__": path})
    finally:
        sys.argv = usual


def run_script(
    spark: SparkSession,
    statements: Sequence[str],
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ``statements`` in order in one session and return the last one's result.

    Commands (DDL, DML, views) take effect as they run; the first failing
    statement raises, leaving earlier ones in effect and later ones unrun.
    There is no rollback.
    """
    if not statements:
        raise ValueError("no statements to run")
    result = None
    for i, statement in enumerate(statements):
        result = run_sql(spark, statement, args)
        if i < len(statements) - 1:  # a query is lazy: run it now, so that its failure stops the script
            result.write.format("noop").mode("overwrite").save()
    return result


def run_job(
    spark: SparkSession,
    fn: Callable[..., DataFrame],
    tables: Mapping[str, str | DataFrame],
    **params: Any,
) -> DataFrame:
    """Call a user PySpark function with named catalog tables and keyword parameters.

    ``tables`` maps the function's argument names to catalog table names (or
    ready DataFrames); the function's result is returned unchanged.
    """
    frames = {
        arg: (spark.table(t) if isinstance(t, str) else t) for arg, t in tables.items()
    }
    return fn(**frames, **params)


@dataclass
class JobOutcome:
    """How a job ended: ``SUCCESS`` or ``FAILED``, its result and what it printed."""

    status: str
    result: DataFrame | None = None
    printed: str = ""
    error: str | None = None
    details: dict = field(default_factory=dict)

    @property
    def success(self) -> bool:
        return self.status == SUCCESS


def submit(job: Callable[[], DataFrame], show_rows: int = 20) -> JobOutcome:
    """Run ``job``, print its first ``show_rows`` rows as the result printer
    does, and report the outcome instead of raising."""
    try:
        df = job()
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()  # printing and later readers take the stored rows: the job runs once
        buf = io.StringIO()
        with redirect_stdout(buf):
            df.show(show_rows)
        printed = buf.getvalue()
        print(printed, end="")
        return JobOutcome(SUCCESS, df, printed)
    except Exception as exc:
        return JobOutcome(FAILED, None, "", f"{type(exc).__name__}: {exc}", {"trace": traceback.format_exc()})


def run_workflow(tasks: Sequence[tuple[str, Callable[[], DataFrame]]]) -> JobOutcome:
    """Run named tasks in order; each starts only if the one before succeeded.

    Returns the last task's outcome, or that of the one that failed, which
    ``details["task"]`` names.
    """
    outcome = JobOutcome(SUCCESS)
    for name, task in tasks:
        outcome = submit(task)
        outcome.details["task"] = name
        if not outcome.success:
            break
    return outcome
