"""Limits and the result printer's preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.text import CELL_WIDTH, printer_cell


def limit_rows(df: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the choice is repeatable (a top-k)."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def preview(
    df: DataFrame,
    n: int = 20,
    width: int = CELL_WIDTH,
    order_by: Sequence[Column | str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The rows the result printer shows, as strings, with a 1-based ``row_number``.

    ``columns`` picks the printed columns (default: all); ``order_by`` may
    use other columns.  Only ``n`` rows leave the top-k, so the numbering
    window is tiny.
    """
    top = limit_rows(df, n, order_by)
    order = list(order_by) if order_by else [F.monotonically_increasing_id()]
    numbered = top.withColumn("row_number", F.row_number().over(Window.orderBy(*order)).cast("int"))
    shown = list(columns) if columns else df.columns
    return numbered.select("row_number", *[printer_cell(F.col(c), width).alias(c) for c in shown])
