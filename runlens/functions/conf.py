"""Parse a flat Spark option string (``--conf k=v --jars x -Dk=v``) into settings.

The parser is a left-to-right scan written as one ``aggregate`` over the
token array, so it runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kind of a parsed setting: a ``--conf k=v`` pair, another ``--option value``,
# or a ``-Dkey=value`` definition.
CONF, OPTION, DEFINE = "conf", "option", "define"

SETTING_TYPE = "struct<kind:string,conf_key:string,conf_value:string>"

# Memory units of Spark size settings, as MiB per unit; no unit means bytes.
MIB_PER_UNIT = {"k": 1.0 / 1024.0, "m": 1.0, "g": 1024.0, "t": 1048576.0}


def tokens(options: Column) -> Column:
    """Tokens of an option string split on runs of white space."""
    parts = F.split(F.coalesce(options, F.lit("")), "\\s+")
    return F.filter(parts, lambda t: t != F.lit(""))


def _before_eq(t: Column) -> Column:
    return F.substring_index(t, "=", 1)


def _after_eq(t: Column) -> Column:
    return F.when(F.instr(t, "=") > 0, F.regexp_extract(t, "(?s)^[^=]*=(.*)$", 1)).otherwise(F.lit(""))


def settings(options: Column) -> Column:
    """``array<struct<kind, conf_key, conf_value>>`` in the order they appear.

    ``--conf`` takes the next token and splits it at the first ``=``; any other
    token starting with ``--`` takes the next token as its value; a ``-Dk=v``
    token is a definition; every other token is skipped.
    """
    empty = F.array().cast(f"array<{SETTING_TYPE}>")
    init = F.struct(F.lit(None).cast("string").alias("pending"), empty.alias("out"))
    no_pending = F.lit(None).cast("string").alias("pending")

    def step(acc: Column, t: Column) -> Column:
        pending, out = acc["pending"], acc["out"]
        conf_pair = F.struct(
            F.lit(CONF).alias("kind"), _before_eq(t).alias("conf_key"), _after_eq(t).alias("conf_value")
        )
        option_pair = F.struct(F.lit(OPTION).alias("kind"), pending.alias("conf_key"), t.alias("conf_value"))
        define_pair = F.struct(
            F.lit(DEFINE).alias("kind"), _before_eq(t).alias("conf_key"), _after_eq(t).alias("conf_value")
        )
        taken = F.when(pending == F.lit("--conf"), conf_pair).otherwise(option_pair)
        return (
            F.when(pending.isNotNull(), F.struct(no_pending, F.array_append(out, taken).alias("out")))
            .when(t.startswith("--"), F.struct(t.alias("pending"), out.alias("out")))
            .when(
                t.startswith("-D") & (F.instr(t, "=") > 0),
                F.struct(no_pending, F.array_append(out, define_pair).alias("out")),
            )
            .otherwise(acc)
        )

    return F.aggregate(tokens(options), init, step, lambda acc: acc["out"])


def last_conf(options: Column, key: str) -> Column:
    """Value of the last ``--conf`` pair for ``key``; null if there is none."""
    pairs = F.filter(settings(options), lambda x: (x["kind"] == F.lit(CONF)) & (x["conf_key"] == F.lit(key)))
    return F.try_element_at(pairs, F.lit(-1))["conf_value"]


def memory_mib(text: Column) -> Column:
    """MiB for a size such as ``32g``, ``32768m`` or ``512K``; null if unparsable."""
    m = F.regexp_extract(text, "^\\s*([0-9]+(?:\\.[0-9]+)?)\\s*([kKmMgGtT]?)\\s*$", 1)
    unit = F.lower(F.regexp_extract(text, "^\\s*([0-9]+(?:\\.[0-9]+)?)\\s*([kKmMgGtT]?)\\s*$", 2))
    number = F.when(m != F.lit(""), m.cast("double"))
    factor = F.lit(1.0 / 1048576.0)
    for u, mib in MIB_PER_UNIT.items():
        factor = F.when(unit == F.lit(u), F.lit(mib)).otherwise(factor)
    return number * factor
