"""Contamination spans against a brute-force search of every window."""

from __future__ import annotations

import random
import re

import pytest

from pagewise.llm import decontamination
from pagewise.llm.decontamination import with_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window):
    doc = words(text)
    hit, names = set(), set()
    for name, item in items:
        wanted = words(item)
        size = min(window, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1) if size else ():
            if tuple(doc[i : i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(str(name))
    return len(doc), len(hit), sorted(names)


def test_matches_brute_force(spark):
    pick = random.Random(5)
    vocabulary = ["a", "b", "Éa", "c1", "D"]
    some = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([1, 3, 6, 7, 9, 12, 20])] + [(7, None), (8, " - "), (9, "a b"), (9, "a b")]
    docs = [(i, some(n)) for i, n in enumerate([0, 1, 5, 30, 80, 200] * 5)]
    docs += [(100, None), (101, "..."), (102, items[6][1].replace(" ", ",\n- ")), (102, items[6][1])]
    found = with_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
        window=6,
    ).collect()
    assert len(found) == len(docs)
    for row in found:
        got = row.contamination
        assert (got.n_words, got.n_hit, got.items) == expected(row.text, items, 6), row.text
        inside = [w for s in got.spans for w in words(row.text[s.start : s.end])]
        assert len(inside) == got.n_hit


def test_offsets_count_characters_of_the_original(spark):
    docs = spark.createDataFrame([("Ünï — say: ONE, two\tthree! four ß",)], "text string")
    items = spark.createDataFrame([("x", "one two three four")], "item_id string, text string")
    (row,) = with_contamination(docs, items).collect()
    (span,) = row.contamination.spans
    assert row.text[span.start : span.end] == "ONE, two\tthree! four"


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "mine")], "doc_id long, text string, contamination string")
    none = spark.createDataFrame([], "item_id long, text string")
    (row,) = with_contamination(docs, none).collect()
    assert row.doc_id == 1 and row.contamination.n_hit == 0
    assert with_contamination(docs.where("false"), none).count() == 0


def test_refuses_more_items_than_fit(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_ITEM_CHARS", 3)
    items = spark.createDataFrame([(1, "four")], "item_id long, text string")
    with pytest.raises(ValueError, match="several calls"):
        with_contamination(items, items)
