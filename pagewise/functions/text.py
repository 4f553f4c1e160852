"""Column expressions for text: whitespace tokens, percent decoding, runs.

All of them are built-in Spark expressions, so they stay in the JVM and, where
Spark allows it, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: U+0009-U+000D, U+001C-U+001F, U+0085 and every Unicode separator
# (categories Zs, Zl, Zp).  Java's plain \s misses most of these.
WS_CLASS = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
WS_RUN = f"[{WS_CLASS}]+"

# Runs of a phrase for segmentation: a maximal Han-script run, a maximal run of
# other letters and digits, or any other single character.
RUN_PATTERN = r"(?s)(\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+|.)"
HAN_RUN = r"^\p{IsHan}"
WORD_RUN = r"^[\p{L}\p{N}]"

# One piece of percent-encoded text: an escape, a run without '%', or a lone '%'.
_PERCENT_PIECE = r"%[0-9A-Fa-f]{2}|[^%]+|%"
_ESCAPE = r"^%[0-9A-Fa-f]{2}$"
_LONE_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def whitespace_tokens(col: Column) -> Column:
    """Split on maximal whitespace runs, ignoring leading and trailing space.

    Null stays null; an empty or all-whitespace string gives an empty array.
    """
    return F.array_remove(F.split(col, WS_RUN), "")


def percent_decode_utf8(col: Column) -> Column:
    """Decode each ``%XX`` escape once and require valid UTF-8.

    Every character that is not part of an escape keeps its UTF-8 bytes, so
    ``+`` and a lone or truncated ``%`` stay literal.  Text whose bytes are
    not valid UTF-8 (GBK bytes, encoded surrogates, overlong forms) is null.
    """
    # the built-in decoder takes "+" for a space and marks invalid bytes with U+FFFD instead of failing
    escaped = F.replace(F.regexp_replace(col, _LONE_PERCENT, "%25"), F.lit("+"), F.lit("%2B"))
    # the array has Spark decode once, and not again for the result
    valid = F.filter(F.array(F.try_url_decode(escaped)), lambda text: ~F.contains(text, F.lit("\ufffd")))
    return F.coalesce(F.get(valid, F.lit(0)), _decoded_bytes(col))


def _decoded_bytes(col: Column) -> Column:
    """:func:`percent_decode_utf8` byte by byte: slower, but tells invalid bytes from a written U+FFFD."""
    pieces = F.regexp_extract_all(col, F.lit(_PERCENT_PIECE), 0)
    as_hex = F.transform(
        pieces,
        lambda p: F.when(p.rlike(_ESCAPE), F.substring(p, 2, 2)).otherwise(F.hex(p)),
    )
    return F.try_validate_utf8(F.unhex(F.array_join(as_hex, "")).cast("string"))


def text_after_marker(col: Column, marker: str) -> Column:
    """Text after the first ``marker``, cut at the next ``&`` or ``marker``.

    Null when the text does not contain the marker.  A ``#fragment`` stays.
    """
    rest = F.substring(col, F.instr(col, marker) + len(marker), 1 << 30)
    cut = F.substring_index(F.substring_index(rest, "&", 1), marker, 1)
    return F.when(col.contains(marker), cut)


def whole_parameter(col: Column, marker: str) -> Column:
    """The value of the first URL parameter that is ``marker`` as a whole, up to the next ``&``.

    Null without one.  A ``#fragment`` stays, as in :func:`text_after_marker`.
    """
    return F.get(F.regexp_extract_all(col, F.lit(rf"[?&]\Q{marker}\E([^&]*)"), F.lit(1)), F.lit(0))


def escaped_line(col: Column) -> Column:
    """Text as one line: line breaks as ``\\n`` and ``\\r``, and a backslash doubled."""
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        col = F.replace(col, F.lit(plain), F.lit(written))
    return col


def unescaped_line(col: Column) -> Column:
    """The text that :func:`escaped_line` wrote as one line."""
    piece = lambda p: F.when(p == "\\n", "\n").when(p == "\\r", "\r").when(p == "\\\\", "\\").otherwise(p)
    return F.array_join(F.transform(F.regexp_extract_all(col, F.lit(r"\\.|[^\\]+"), F.lit(0)), piece), "")
