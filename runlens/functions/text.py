"""Text expressions: tokens, lines, the result printer's cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators of the word-count job: space, tab, newline, carriage return
# and form feed.  Everything else (case, punctuation, Unicode) stays in a word.
WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"

# Control characters the result printer shows escaped, with their escape letter.
PRINTER_ESCAPES = (
    ("\n", "n"),
    ("\t", "t"),
    ("\r", "r"),
    ("\f", "f"),
    ("\b", "b"),
    ("\x0b", "v"),
    ("\x07", "a"),
)

# A printed cell longer than this many UTF-16 units is cut.
CELL_WIDTH = 20


def words(text: Column) -> Column:
    """Array of the words of ``text`` (no empty strings; null text gives [])."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_SEPARATORS)
    return F.filter(parts, lambda w: w != F.lit(""))


def lines(text: Column) -> Column:
    """Lines split on ``\\n``; a final empty piece (after a last newline) is dropped."""
    parts = F.split(text, "\n", -1)
    n = F.size(parts)
    return F.when(
        (n > 0) & (F.try_element_at(parts, F.lit(-1)) == F.lit("")), F.slice(parts, 1, n - 1)
    ).otherwise(parts)


def tail_lines(text: Column, k: int) -> Column:
    """The last ``k`` lines of ``text`` joined by ``\\n``."""
    arr = lines(text)
    start = F.greatest(F.size(arr) - F.lit(k - 1), F.lit(1))
    return F.array_join(F.slice(arr, start, F.lit(k)), "\n")


def utf16_length(s: Column) -> Column:
    return F.octet_length(F.encode(s, "UTF-16BE")) / F.lit(2)


def printer_cell(value: Column, width: int = CELL_WIDTH) -> Column:
    """The text the result printer shows for one cell.

    Null prints as ``NULL``; control characters print as a backslash plus a
    letter; a text longer than ``width`` UTF-16 units is cut to ``width - 3``
    units plus ``...``.
    """
    s = value.cast("string")
    for ch, letter in PRINTER_ESCAPES:
        s = F.replace(s, F.lit(ch), F.lit("\\" + letter))
    s = F.coalesce(s, F.lit("NULL"))
    units = F.encode(s, "UTF-16BE")
    keep = (width - 3) * 2
    head = units.substr(1, keep)
    # A cut through a surrogate pair leaves half a character; print it as "?".
    last_high = F.conv(F.hex(units.substr(keep - 1, 1)), 16, 10).cast("int").between(0xD8, 0xDB)
    cut = F.when(
        last_high, F.concat(F.decode(units.substr(1, keep - 2), "UTF-16BE"), F.lit("?"))
    ).otherwise(F.decode(head, "UTF-16BE"))
    return F.when(utf16_length(s) > width, F.concat(cut, F.lit("..."))).otherwise(s)
