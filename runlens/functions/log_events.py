"""Events of a log text: a line with time, level and source, and the lines that continue it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = ("INFO", "WARN", "ERROR", "DEBUG", "TRACE")

# Valid days as yy/MM/dd, for the years 2000 to 2099.
_DAY = (
    r"(?:\d\d/(?:(?:0[13578]|1[02])/(?:0[1-9]|[12]\d|3[01])|(?:0[469]|11)/(?:0[1-9]|[12]\d|30)|02/(?:0[1-9]|1\d|2[0-8]))"
    r"|(?:[02468][048]|[13579][26])/02/29)"
)
_START = rf"({_DAY} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) ({'|'.join(LEVELS)}) (\S+?): "

EVENT_FIELDS = ("event_no", "event_time", "level", "source", "message")


def log_events(text: Column) -> Column:
    """The events of ``text``, an array of structs with ``EVENT_FIELDS``.

    A line that starts with a valid ``yy/MM/dd HH:mm:ss`` time, a level, a source and
    ``": "`` starts an event.  All other lines, such as tracebacks, belong to the
    message of the event before them.  Those before the first event form one of
    their own without time, level and source.  Empty text has no events.
    """
    whole = F.regexp_replace(text, r"\n\z", "")
    parts = F.when(text != "", F.split(whole, rf"\n(?={_START})", -1))

    def event(part: Column, i: Column) -> Column:
        field = lambda n: F.nullif(F.regexp_extract(part, rf"\A{_START}", n), F.lit(""))
        time = F.concat(F.lit("20"), F.translate(field(1), "/", "-"))
        values = [(i + 1).cast("int"), F.to_timestamp_ntz(time), field(2), field(3), F.regexp_replace(part, rf"\A{_START}", "")]
        return F.struct(*[v.alias(n) for v, n in zip(values, EVENT_FIELDS, strict=True)])

    return F.transform(parts, event)
