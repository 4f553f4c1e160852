"""Stages of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from corpus_pipeline import in_known_language

TEXTS = ["A clean text.", "Один текст", "12 - 3", "", None]


def kept(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return sorted(r.doc_id for r in in_known_language(spark, docs, "").collect())


def test_texts_stay_without_declared_languages(spark):
    assert kept(spark, [(i, t, None, "site") for i, t in enumerate(TEXTS * 3)]) == [0, 1, 5, 6, 10, 11]


def test_three_documents_stay(spark):
    assert kept(spark, [(i, f"Text {i} of a few", "en", "site") for i in range(3)]) == [0, 1, 2]


def test_few_and_many_declared_languages_keep_the_same_texts(spark):
    rows = [(i, t, "en", "site") for i, t in enumerate(TEXTS)]
    many = [(100 + i, f"Text {i} of many", "en", "site") for i in range(9)]
    assert kept(spark, rows) == [i for i in kept(spark, rows + many) if i < 100] == [0, 1]
