"""Render a dialogue once for each of its speakers, with that speaker as the
assistant.

The other speakers become named users; system turns stay.  ``rotate_perspectives``
gives each turn as a row of its own, with the rendered message and the part of
it to train on, so even a dialogue with a large share of all turns spreads over
many tasks.  ``join_messages`` puts these together to whole dialogues.

Only the renderer writes message marks: where a text or a name holds one, a
backslash is put into it (``<\\|im_end|>``), and a name's line breaks are
written as ``\\n`` and ``\\r``.  Both can be undone.

Rows: a turn without a role is an unnamed user's and a null text is empty.  A
row without a conversation, or in one with no named speaker, has no
perspective and gives no rows.  Repeated turns are rendered each; turns of the
same number follow one another by speaker and text.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _escape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|(im_start|im_end)\|>", r"<\\$1|$2|>")


def _escape_name(name: Column) -> Column:
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        name = F.replace(name, F.lit(plain), F.lit(written))
    return _escape_marks(name)


def rotate_perspectives(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
    text_col: str = "text", system: str = "system",
) -> DataFrame:
    """One row per turn and speaker of its conversation.

    ``message`` is the rendered turn; its characters from ``train_from`` up to
    ``train_to`` (both 0 for other speakers' turns) are the assistant's words
    with the end mark.
    """
    said = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
        F.col(speaker_col).alias("said_by"), _escape_marks(F.coalesce(text_col, F.lit(""))).alias("text"),
    )
    speakers = (
        said.where(F.col("said_by") != system).select("conversation", F.col("said_by").alias("speaker")).distinct()
    )
    role = (
        F.when(F.col("said_by") == system, "system")
        .when(F.col("said_by") == F.col("speaker"), "assistant")
        .otherwise("user")
    )
    name = F.when(F.col("as_role") == "user", F.col("said_by"))
    head = F.concat(F.lit(START), "as_role", F.coalesce(F.concat(F.lit(" name="), _escape_name(F.col("name"))), F.lit("")), F.lit("\n"))
    own = F.col("as_role") == "assistant"
    return (
        said.join(speakers, "conversation")
        .withColumn("as_role", role)
        .withColumn("name", name)
        .select(
            "conversation", "speaker", "turn", "as_role", "name",
            F.concat(head, "text", F.lit(f"{END}\n")).alias("message"),
            F.when(own, F.length(head)).otherwise(0).cast("long").alias("train_from"),
            F.when(own, F.length(head) + F.length("text") + len(END)).otherwise(0).cast("long").alias("train_to"),
        )
    )


def join_messages(messages: DataFrame, turns: int = 1024) -> DataFrame:
    """Whole dialogues from the rows of ``rotate_perspectives``.

    One row per conversation, speaker and ``part``, where a part holds the turns
    of ``turns`` neighbouring numbers (null counts as 0), so a dialogue of usual
    length is one row and an endless one stays in pieces.  The parts' ``text`` in
    order is the rendered dialogue.  ``train`` lists the characters to train on,
    as ``from`` and ``to`` within the part's text.
    """
    number = F.coalesce("turn", F.lit(0))
    message = F.struct("turn", "name", "message", "train_from", "train_to")
    grouped = messages.groupBy("conversation", "speaker", F.floor(number / turns).alias("part")).agg(
        F.sort_array(F.collect_list(message)).alias("said")
    )
    start = F.struct(F.lit(0).cast("long").alias("length"), F.array().cast("array<struct<from:bigint,to:bigint>>").alias("train"))

    def add(done: Column, m: Column) -> Column:
        span = F.struct((done["length"] + m["train_from"]).alias("from"), (done["length"] + m["train_to"]).alias("to"))
        return F.struct(
            (done["length"] + F.length(m["message"])).alias("length"),
            F.when(m["train_to"] > 0, F.array_append(done["train"], span)).otherwise(done["train"]).alias("train"),
        )

    return grouped.select(
        "conversation", "speaker", "part", F.size("said").alias("n_turns"),
        F.array_join(F.col("said.message"), "").alias("text"), F.aggregate("said", start, add)["train"].alias("train"),
    )
