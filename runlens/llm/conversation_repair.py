"""Turn damaged conversations into well-formed ones with the cheapest edits.

A well-formed conversation is empty, or an optional system turn and then pairs of
a user and an assistant turn.  Turns can be kept (0), given the role user or
assistant (3) or deleted (4), and an empty user or assistant turn can be inserted
anywhere (3).  Blank and repeated turns must go; a truncated one costs 3 if it
stays.  Among the cheapest series of edits, the least by the edits' initials wins.

The edits come from a generalised LR parse.  Each edit that the grammar allows
next continues a stack, the stacks share what lies beneath, and of equal stacks
only the cheapest survives.  So a turn costs the same at any length of
conversation.  Only a role and a fault per turn are gathered by conversation; the
texts stay where they are.

Rows: turns are ordered by number, nulls first, then by role and text.  A null text
is blank and a null role unknown.  The first fault of a turn counts: ``blank``,
``duplicate`` (role and text came before in the conversation) or ``truncated`` (its
last visible character isn't one of ``.!?``).  Turns without a conversation id
form one conversation.  An empty table gives empty results.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import stored

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# dialogue: (nothing) | turns | s turns      turns: u a | turns u a
# The parser's states after a letter or a whole "turns" (T), and the states in
# which a rule is complete, with the number of its parts.
_NEXT = {
    ("start", "s"): "s", ("start", "u"): "u", ("s", "u"): "u", ("u", "a"): "ua",
    ("start", "T"): "T", ("s", "T"): "T", ("T", "u"): "Tu", ("Tu", "a"): "Tua",
}
_COMPLETE = {"ua": 2, "Tua": 3}
_START = ("start", None)
_FINAL = {"start", "T"}

_LEGAL = {"su", "ua", "au"}


@functools.cache
def _shift(stack: tuple, letter: str) -> tuple | None:
    """``stack`` after one more letter; None if the grammar forbids it."""
    state = _NEXT.get((stack[0], letter))
    if state is None:
        return None
    stack = (state, stack)
    if state in _COMPLETE:
        for _ in range(_COMPLETE[state]):
            stack = stack[1]
        stack = (_NEXT[stack[0], "T"], stack)
    return stack


class _Top(NamedTuple):
    """The cheapest way to a stack.  ``rank`` orders the edits of all tops before
    the current turn, and ``edits`` are those since."""

    cost: int
    rank: int
    edits: str
    before: tuple | None  # the edits of earlier turns, latest first


def _keep_least(tops: dict[tuple, _Top], stack: tuple | None, top: _Top) -> bool:
    if stack is None or (stack in tops and tops[stack][:3] <= top[:3]):
        return False
    tops[stack] = top
    return True


def _insert(tops: dict[tuple, _Top]) -> dict[tuple, _Top]:
    """``tops`` and what inserted turns make of them."""
    tops, new = dict(tops), list(tops)
    while new:
        stack = new.pop()
        cost, rank, edits, before = tops[stack]
        for role in "ua":
            after = _shift(stack, role)
            if _keep_least(tops, after, _Top(cost + INSERT, rank, f"{edits}I{role}", before)):
                new.append(after)
    return tops


def cheapest_edits(roles: str, faults: str) -> tuple[int, list[str]]:
    """Cost and edits of a conversation, given the initials of its roles and faults.

    There is a text for each turn: its edit and those inserted before it, each
    as an initial and that of the resulting role.  Edits after the last turn
    are part of the last text.
    """
    tops = {_START: _Top(0, 0, "", None)}
    for role, fault in zip(roles, faults, strict=True):
        found: dict[tuple, _Top] = {}
        for stack, (cost, rank, edits, before) in _insert(tops).items():
            _keep_least(found, stack, _Top(cost + DELETE, rank, f"{edits}D-", before))
            if fault not in "bd":
                cost += TRUNCATED * (fault == "t")
                _keep_least(found, _shift(stack, role), _Top(cost, rank, f"{edits}K{role}", before))
                for new in "ua":
                    _keep_least(found, _shift(stack, new), _Top(cost + RENAME, rank, f"{edits}R{new}", before))
        ranks = {key: i for i, key in enumerate(sorted({top[1:3] for top in found.values()}))}
        tops = {s: _Top(t.cost, ranks[t[1:3]], "", (t.edits, t.before)) for s, t in found.items()}
    best = min((top for stack, top in _insert(tops).items() if stack[0] in _FINAL), key=lambda top: top[:3])
    series, node = [], best.before
    while node:
        series.append(node[0])
        node = node[1]
    series.reverse()
    if series:
        series[-1] += best.edits
    return best.cost, series


_cheapest_edits_of_short = functools.lru_cache(1 << 14)(cheapest_edits)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        illegal, costs, audits, series = [], [], [], []
        for turns in batch.column("turns"):
            roles = "".join(turns.values.field("initial").to_pylist())
            faults = "".join(turns.values.field("mark").to_pylist())
            cost, edits = (_cheapest_edits_of_short if len(roles) < 100 else cheapest_edits)(roles, faults)
            illegal.append(sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:], strict=False)))
            costs.append(cost)
            audits.append("".join(edits)[::2])
            series.append([{"at": at, "edits": e} for at, e in zip(turns.values.field("at").to_pylist(), edits, strict=True)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conversation"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string()),
             pa.array(series, pa.list_(pa.struct({"at": pa.int64(), "edits": pa.string()})))],
            ["conversation", "illegal", "cost", "audit", "series"],
        )


def _numbered(turns: DataFrame, id_col: str) -> DataFrame:
    """Turns with ``at``, which grows in the order of all turns, and their fault."""
    ordered = turns.select(F.col(id_col).alias("conversation"), "turn", "role", "text").orderBy(
        "conversation", F.asc_nulls_first("turn"), "role", "text"
    )
    rows = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "turns-in-order")
    firsts = rows.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(F.coalesce(last, F.lit("")) == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    return stored(rows.join(firsts, "at", "left").withColumn("fault", fault).drop("first"), "turns-with-faults")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """A report on every conversation of ``turns``, and all turns with their edits.

    The report holds ``conversation``, ``gaps`` (numbers missing between its least
    and greatest turn), the number of ``blank``, ``duplicate`` and ``truncated``
    turns, ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and
    ``audit`` (the initials of the edits: Keep, Rerole, Delete, Insert).

    The turns come with ``edit``, with the role and text that it gives them, and
    in order of ``at`` and ``part``.  Those not deleted are the repaired conversation.
    """
    rows = _numbered(turns, id_col)
    initial = F.coalesce(F.nullif(F.substring("role", 1, 1), F.lit("")), F.lit("?"))
    mark = F.coalesce(F.substring("fault", 1, 1), F.lit("-"))
    number = F.col("turn")
    gathered = rows.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("at", initial.alias("initial"), mark.alias("mark")))).alias("turns")
    )
    edits = stored(
        gathered.mapInArrow(
            _edits,
            f"conversation {rows.schema['conversation'].dataType.simpleString()}, illegal long, cost long, audit string, "
            "series array<struct<at: long, edits: string>>",
        ),
        "conversation-edits",
    )
    counts = rows.groupBy("conversation").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    report = counts.withColumnRenamed("conversation", "_id").join(edits.drop("series"), F.col("_id").eqNullSafe(F.col("conversation")))

    series = edits.select(F.inline("series"))
    each = F.transform(F.sequence(F.lit(1), F.length("edits"), F.lit(2)), lambda i: F.substring(F.col("edits"), i, F.lit(2)))
    edit, role = F.substring("code", 1, 1), F.when(F.col("code").endswith("u"), "user").otherwise("assistant")
    repaired = (
        rows.join(series, "at").select("*", F.posexplode(each).alias("part", "code"))
        .select(
            "conversation", "at", "part", edit.alias("edit"), F.when(edit != "I", number).alias("turn"),
            F.when(edit.isin("I", "R"), role).otherwise(F.col("role")).alias("role"),
            F.when(edit == "I", "").otherwise(F.col("text")).alias("text"), F.when(edit != "I", F.col("fault")).alias("fault"),
        )
    )
    return report.drop("_id"), repaired


def _digest_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of ordered lines by conversation; holds one digest, not the lines."""
    now, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(batch.column("conversation").to_pylist(), batch.column("line").to_pylist(), strict=True):
            if digest is None or conversation != now:
                if digest is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = conversation, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield _digests(done, batch.schema.field("conversation").type)
    if digest is not None:
        yield _digests([(now, digest.hexdigest())], batch.schema.field("conversation").type)


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conversation", "sha256"]
    )


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``conversation`` and ``sha256`` of its remaining turns as lines ``role:text``."""
    lines = repaired.where("edit != 'D'").select("conversation", "at", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = repaired.schema["conversation"].dataType.simpleString()
    return (
        lines.repartition("conversation").sortWithinPartitions("conversation", "at", "part")
        .select("conversation", "line").mapInArrow(_digest_each, f"conversation {kind}, sha256 string")
    )
