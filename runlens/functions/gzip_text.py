"""Decode gzip-compressed UTF-8 bodies, as the log store keeps driver logs.

Spark has no built-in gunzip for a binary column, so this is one small
Arrow-batched Pandas UDF: bytes in, ``struct<reason, text>`` out.  A body is
all or nothing, like the submitter's own reader: any gzip error gives no
text.  The reason codes are

* ``null``        readable; ``text`` is the decoded content (may be ``''``)
* ``empty``       zero bytes
* ``not_gzip``    does not start with the gzip magic bytes
* ``truncated``   starts like gzip but does not decompress completely
* ``not_utf8``    decompresses, but the bytes are not valid UTF-8 (text ``''``)

Everything after decoding (lines, tokens, patterns) runs as built-in
expressions on the JVM.
"""

from __future__ import annotations

import gzip
import sys
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GZIP_MAGIC = b"\x1f\x8b"
PIECE = 4 << 20

DECODE_SCHEMA = T.StructType(
    [T.StructField("reason", T.StringType()), T.StructField("text", T.StringType())]
)


def decode_gzip_utf8(body: bytes | None) -> tuple[str | None, str | None]:
    """Plain-Python decoding of one body; returns ``(reason, text)``."""
    if body is None:
        return "empty", None
    data = bytes(body)
    if len(data) == 0:
        return "empty", None
    if not data.startswith(GZIP_MAGIC):
        return "not_gzip", None
    try:
        raw = gzip.decompress(data)
    except (EOFError, OSError, zlib.error):
        return "truncated", None
    try:
        return None, raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", ""


@F.pandas_udf(DECODE_SCHEMA)
def _decode_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Texts are handed on whenever they add up to ``PIECE`` characters, so memory
    depends on neither the number of bodies nor how well they are compressed."""
    for bodies in batches:
        pairs, size = [], 0
        for body in bodies:
            pairs.append(decode_gzip_utf8(body))
            size += len(pairs[-1][1] or "")
            if size >= PIECE:
                yield pd.DataFrame(pairs, columns=["reason", "text"])
                pairs, size = [], 0
        if pairs:
            yield pd.DataFrame(pairs, columns=["reason", "text"])


# Marked as non-deterministic so that Spark neither repeats the decoding for a
# filter on its result nor moves it ahead of the choice of objects.
_decode_once = _decode_batch.asNondeterministic()


def gunzip_utf8(body: Column | str) -> Column:
    """``struct<reason string, text string>`` for a gzip body column."""
    return _decode_once(F.col(body) if isinstance(body, str) else body)
