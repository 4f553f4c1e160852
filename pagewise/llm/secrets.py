"""Find credentials in texts.

One Aho-Corasick pass over a folded copy of the text finds every keyword that a
credential can start with; regular expressions run only where a keyword lies,
anchored to it.  In the folded copy letters are lower case and every
hexadecimal digit is the same character, so a long hexadecimal run, which has
no keyword of its own, is found by the same automaton.  Tokens that carry a
checksum are reported only if it is right.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.spans import SPANS, replaced
from pagewise.llm.texts import code_points, per_text

#: The kinds of findings, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "checked")
SHORTEST_VALUE, SHORTEST_ACCESS, SHORTEST_HEX = 6, 20, 24

FIELDS = f"spans {SPANS}"

_HEX = b"0123456789abcdef"
_FOLD = bytes(48 if (c := ord(chr(b).lower()) if b < 128 else b) in _HEX else c for b in range(256))
_ASSIGN = re.compile(
    rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_LONG_HEX = re.compile(rb"[0-9a-f]{%d,}" % SHORTEST_HEX)
_FOLDED_RUN = re.compile(rb"0+")
#: Prefix, 30 random characters and their CRC-32 as six base-62 digits.
_CHECKED = re.compile(rb"(?:gh[oprsu]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_STARTS = {
    "assign": (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"),
    "access": (b"AKIA",),
    "hex": (b"0" * SHORTEST_HEX,),
    "checked": (b"gho_", b"ghp_", b"ghr_", b"ghs_", b"ghu_", b"npm_"),
}


def with_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``into`` of the credentials in ``text``.

    Each entry has its ``kind``, ``start`` and ``end`` (characters, end
    exclusive), ordered by start and then by kind as in ``KINDS``:

    * ``assign``: a value of 6 or more characters given to a name such as
      ``password`` or ``api_key``;
    * ``access``: an access key id of 20 or more characters;
    * ``hex``: 24 or more hexadecimal digits in lower case;
    * ``checked``: a token with an embedded checksum that holds.

    Within a kind findings do not overlap.  Null and empty texts have none.
    Rows and other columns stay as they are; a column already named ``into``
    is replaced.
    """
    return docs.withColumn(into, per_text(lambda: find_secrets, FIELDS)(F.col(text))["spans"])


def redacted(text: str, spans: str, mark: str = "[secret]") -> Column:
    """``text`` with every span of the array column ``spans`` replaced by ``mark``."""
    return replaced(text, spans, lambda span, whole: F.lit(mark))


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in _STARTS.items():
        for word in words:
            found.add_word(word.translate(_FOLD).decode("latin-1"), (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: bytes) -> tuple:
    """The credentials of one text, as the single field of ``FIELDS``."""
    plain = text.translate(_FOLD)
    after = dict.fromkeys(KINDS, 0)  # where the next finding of a kind may start
    found: list[tuple[int, int, int]] = []
    for last, (kind, size) in _automaton().iter(plain.decode("latin-1")):
        start = last + 1 - size
        if start < after[kind]:
            continue
        if kind == "hex":
            after[kind] = _FOLDED_RUN.match(plain, start).end()
            found += [(m.start(), 2, m.end()) for m in _LONG_HEX.finditer(text, start, after[kind])]
        elif kind == "assign" and (m := _ASSIGN.match(text, start)):
            after[kind] = m.end()
            if len(m[1]) >= SHORTEST_VALUE:
                found.append((start, 0, m.end()))
        elif kind == "access" and (m := _ACCESS.match(text, start)):
            after[kind] = m.end()
            if m.end() - start >= SHORTEST_ACCESS:
                found.append((start, 1, m.end()))
        elif kind == "checked" and (m := _CHECKED.match(text, start)) and _base62(zlib.crc32(m[1])) == m[2]:
            after[kind] = m.end()
            found.append((start, 3, m.end()))
    found.sort()
    offsets = code_points(text, [at for start, _, end in found for at in (start, end)])
    return ([{"kind": KINDS[k], "start": a, "end": b} for (_, k, _), a, b in zip(found, offsets[::2], offsets[1::2])],)


def _base62(number: int) -> bytes:
    digits = bytearray()
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits.append(_BASE62[digit])
    return bytes(reversed(digits))
