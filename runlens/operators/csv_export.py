"""CSV files that other programs read without loss, and reading them back.

UTF-8 with one header line per file and commas between fields.  A field with
a comma, a quote or a line break stands in double quotes, and quotes inside
it are doubled.  A backslash is an ordinary character.  Null is an empty
field, an empty text is ``""``.  Times read ``yyyy-MM-dd HH:mm:ss.SSSSSS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_FORMAT = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": _TIME, "timestampNTZFormat": _TIME, "encoding": "UTF-8",
}
# Stands for null on reading, so that "" stays a text. No exported text holds NUL.
_NO_TEXT = "\0"


def _checked(df: DataFrame) -> DataFrame:
    """``df``, which fails on a value that readers of CSV would lose."""
    out = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name.replace('`', '``')}`")
        fail = lambda why, f=field: F.raise_error(F.lit(f"column {f.name} holds {why}")).cast(f.dataType)
        value = column
        if isinstance(field.dataType, T.StringType):
            value = F.when(F.contains(column, F.lit("\0")), fail("a NUL character, which CSV can't carry")).otherwise(value)
        if len(df.columns) == 1:
            value = F.when(column.isNull(), fail("a null on a line of its own, which readers skip")).otherwise(value)
        out.append(value.alias(field.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV files in the folder ``path``, replacing an earlier export.

    Columns are texts, numbers, booleans, dates or times.  Files hold at most
    ``rows_per_file`` rows, since one with line breaks in its fields can't be
    split on reading.  A text with a NUL character fails the export, and so does a null in a
    table of one column: it would be a blank line, which readers skip.
    """
    (
        _checked(df).write.mode("overwrite").options(**_FORMAT, nullValue="", emptyValue='""')
        .option("maxRecordsPerFile", rows_per_file).csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of an export, equal to those written in every character."""
    return (
        spark.read.schema(schema).options(**_FORMAT, nullValue=_NO_TEXT, emptyValue="")
        .options(multiLine=True, maxCharsPerColumn=-1, mode="FAILFAST").csv(path)
    )
