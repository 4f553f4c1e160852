"""Held-out accuracy of the language and quality models on texts made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pagewise.llm.language import fit_text_model, with_language
from pagewise.llm.quality import fit_quality, side_features, with_quality

WORDS = {"aa": "lorem ipsum dolor sit amet elit", "bb": "wug blick dax fep toma zorp"}


def said(pick, language, n):
    return " ".join(pick.choice(WORDS[language].split()) for _ in range(n))


def test_language_from_text_and_surroundings(spark):
    pick = random.Random(2)
    rows = [(said(pick, l, 20), l.upper(), f"{l}.example", l, l) for l in WORDS for _ in range(40)]
    rows += [(said(pick, "bb", 20), "AA", "aa.example", "aa", "bb"), ("x", None, "aa.example", "aa", "aa"), ("x", None, "bb.example", "bb", "bb")]
    rows += [(None, "AA", None, None, None), ("12 - 3", "AA", "aa.example", "aa", None), ("", None, None, None, None)]
    table = spark.createDataFrame(rows, "text string, declared string, host string, suffix string, truth string").withColumn("language", F.lit(1))
    columns = [F.col(c) for c in ("text", "declared", "host", "suffix")]
    model = fit_text_model(table, *columns[:2])
    found = with_language(table, model, *columns).collect()
    assert len(found) == len(rows) and all(r.language == r.truth for r in found)
    assert all(0.5 <= r.confidence <= 1 for r in found if r.truth)
    none = table.where("false")
    assert with_language(none, fit_text_model(none, *columns[:2]), *columns).count() == 0


def test_quality_on_documents_without_labels(spark):
    pick = random.Random(9)
    docs, labels = [], []
    for i in range(400):
        good = i % 3 > 0
        text = said(pick, "aa", 30) if good else said(pick, "bb", 20) + " $$$ ###"
        docs.append((i, text, "site" if good else "dump", "aa", len(text), good))
        labels += [(i, int(good))] if i < 200 else []
    docs += [(None, None, None, None, None, None), (1, "", "site", None, 0, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars long, good boolean")
    known = spark.createDataFrame([*labels, (None, 1), (5, None), (9999, 1)], "doc_id long, quality int")
    scored = with_quality(table, fit_quality(table, known)).collect()
    held = [r for r in scored if r.good is not None and r.doc_id >= 200]
    assert len(scored) == 402 and sum((r.quality > 0.5) == r.good for r in held) >= 0.97 * len(held)
    assert all(0 <= r.quality <= 1 for r in scored)
    unknown = with_quality(table, fit_quality(table, known.where("false"))).first()
    assert unknown.quality is not None and with_quality(table.where("false"), fit_quality(table.where("false"), known)).count() == 0


def test_small_source_without_labels_is_taught(spark):
    pick = random.Random(5)
    docs = []
    for i in range(16_000):
        source = "late" if i % 800 == 7 else "site" if i % 3 else "dump"
        docs.append((i, said(pick, "aa", 30) if source == "site" else said(pick, "bb", 30), source, "aa", 150))
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars long")
    labels = [(i, int(source == "site")) for i, _, source, *_ in docs[:400] if source != "late"]
    model = fit_quality(table, spark.createDataFrame(labels, "doc_id long, quality int"))
    late, unseen = (model.side @ side_features(source, "aa", 150) for source in ("late", "never seen"))
    assert late < unseen - 1
