"""Find passages of test sets in training documents.

Every test item is normalised to its words.  One Aho-Corasick automaton holds
short, evenly spaced word blocks of all items, so one pass over a document's
normalised words finds every place where a shared passage could lie; each hit
is then grown to the longest run of words that the document and the item
share.  A run of at least ``window`` words is contamination, and it is
reported with its offsets in the original text.

Any ``window`` consecutive item words contain one whole block, so no shared
window is missed, and the automaton grows with the items' text rather than
with the number of their windows.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.texts import code_points, folded, per_text, plain_words

#: An automaton takes roughly 50 bytes per character in each Python worker.
MAX_ITEM_CHARS = 8_000_000

FIELDS = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


def with_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    into: str = "contamination",
) -> DataFrame:
    """``docs`` with a struct column ``into`` that describes shared passages.

    The struct holds ``n_words``, ``n_hit`` (words inside shared passages),
    ``items`` (distinct ids of the matching items as sorted strings) and
    ``spans`` (character offsets of the passages, end exclusive).

    An item of fewer than ``window`` words must occur whole.  Null or empty
    texts have no words and match nothing; items without words are ignored;
    an item without an id marks passages but is not listed.  Rows and other
    columns of ``docs`` stay as they are; a column already named ``into`` is
    replaced.  The items are held in memory by every worker, so more than
    ``MAX_ITEM_CHARS`` characters of them are refused: scan such a test
    collection in several calls.
    """
    total = items.agg(F.coalesce(F.sum(F.length(item_text)), F.lit(0))).first()[0]
    if total > MAX_ITEM_CHARS:
        raise ValueError(f"{total} characters of test items exceed the limit of {MAX_ITEM_CHARS}; use several calls")
    known = items.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary")).distinct().collect()
    passages = tuple(sorted(((i, bytes(t)) for i, t in known if t), key=repr))
    return docs.withColumn(into, per_text(lambda: _Scanner.of(passages, window).scan, FIELDS)(F.col(text)))


class _Scanner:
    """The automaton of a set of items, and the search of one text with it."""

    @staticmethod
    @lru_cache(maxsize=1)
    def of(passages: tuple, window: int) -> _Scanner:
        """One scanner per worker process, shared by its tasks."""
        return _Scanner(passages, window)

    def __init__(self, passages: tuple, window: int):
        self.window = window
        self.items = [(name, plain_words(text)) for name, text in passages]
        self.automaton = ahocorasick.Automaton()
        step = max(1, window // 2)
        for number, (_, words) in enumerate(self.items):
            short = len(words) < window
            size = len(words) if short else step
            for at in range(0, len(words) - size + 1, size) if words else ():
                key = _joined(words[at : at + size])
                self.automaton.add_word(key, (size, [*self.automaton.get(key, (0, []))[1], (number, at)]))
        if len(self.automaton):
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        words = plain_words(text)
        if not words or not len(self.automaton):
            return len(words), 0, [], []
        line = _joined(words)
        hit, names, gaps = bytearray(len(words)), set(), None
        grown: dict[tuple[int, int], int] = {}  # end of the last run by item and shift
        for end, (size, places) in self.automaton.iter(line):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
            first = int(np.searchsorted(gaps, end)) - size
            for number, at in places:
                if grown.get((number, first - at), -1) > first:
                    continue
                name, wanted = self.items[number]
                a, b = _grow(words, wanted, first, at, size)
                grown[number, first - at] = b
                if b - a >= min(self.window, len(wanted)):
                    hit[a:b] = b"\1" * (b - a)
                    names.add(name)
        return len(words), hit.count(1), sorted(names - {None}), _spans(text, words, hit)


def _joined(words: list[bytes]) -> str:
    """The words between single spaces, one character for each byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _grow(words: list[bytes], wanted: list[bytes], first: int, at: int, size: int) -> tuple[int, int]:
    """The longest shared run around equal blocks that start at ``first`` and ``at``."""
    before = 0
    while before < min(first, at) and words[first - before - 1] == wanted[at - before - 1]:
        before += 1
    end = first + size
    while end < len(words) and end - first + at < len(wanted) and words[end] == wanted[end - first + at]:
        end += 1
    return first - before, end


def _spans(text: bytes, words: list[bytes], hit: bytearray) -> list[dict]:
    """Runs of hit words as character offsets of the original text."""
    if not any(hit):
        return []
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.frombuffer(hit, np.uint8), [0])))).tolist()
    place, bounds, plain = 0, [], folded(text)
    wanted = iter(edges)
    start, stop = next(wanted), next(wanted)
    for number, word in enumerate(words):
        place = plain.index(word, place)
        if number == start:
            bounds.append(place)
        place += len(word)
        if number == stop - 1:
            bounds.append(place)
            start, stop = next(wanted, -1), next(wanted, -1)
            if start < 0:
                break
    offsets = code_points(text, bounds)
    return [{"start": a, "end": b} for a, b in zip(offsets[::2], offsets[1::2])]
