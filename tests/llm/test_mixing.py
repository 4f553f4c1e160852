"""Source mixes against a plain reshare loop, and positions against the schedules."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagewise.llm.mixing import in_training_order, with_curriculum, word_count
from pagewise.llm.queries import repeating_schedules, source_mix


def reshared(sizes, weights, passes=3):
    """Targets by sharing the excess again until no source is above its limit."""
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(passes * sizes[s] for s in full)
        rest = sum(weights[s] for s in sizes if s not in full)
        targets = {s: passes * sizes[s] if s in full else left * weights[s] / rest for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > passes * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.fixture(scope="module")
def planned(spark):
    rows = [(i, source, n) for source, count in [("a", 3), ("b", 40), ("c", 200), ("é", 5), (None, 9), ("z", 1)]
            for i, n in ((hash((source or "", k)) % 10**6, k * 7 % 23) for k in range(count))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    return with_curriculum(docs, repeating_schedules(docs)).cache()


def test_targets_and_taken_words(planned):
    rows = planned.collect()
    assert len(rows) == 258
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken <= 3 * r.size and r.taken == sum(p.words for p in r.passes)
    assert all(r.source_size == sizes[r.source] for r in rows)
    order = [*sorted(s for s in sizes if s is not None), None]
    expected = reshared(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for source in sizes:
        assert targets[source] == pytest.approx(expected[source])
        assert abs(taken[source] - expected[source]) <= 1


def test_positions_follow_the_schedule(planned):
    """Half way, a schedule that falls from 6 to 4 has asked for 5.5 / 10 of its words."""
    ordered = in_training_order(planned)
    positions = [r.position for r in ordered.collect()]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    early = ordered.where("source = 'é'").agg(F.sum(F.when(F.col("position") < 0.5, F.col("words"))) / F.sum("words")).first()[0]
    late = ordered.where("source = 'c'").agg(F.sum(F.when(F.col("position") < 0.5, F.col("words"))) / F.sum("words")).first()[0]
    assert early == pytest.approx(0.55, abs=0.15) and late == pytest.approx(0.375, abs=0.05)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, " \u00a0 x\t\n"), (1, "a", None), (1, "a", "")], "doc_id long, source string, text string")
    sized = docs.withColumn("size", word_count("text")).withColumn("target", F.lit("mine"))
    rows = with_curriculum(sized, repeating_schedules(docs)).collect()
    assert sorted((r.size, r.taken) for r in rows) == [(0, 0), (0, 0), (2, 2)]
    assert with_curriculum(sized.where("false"), repeating_schedules(docs)).count() == 0


def test_documents_come_in_training_order(spark, scratch):
    texts = [(i, f"{i % 7}", "word " * (i * 5 % 11)) for i in range(60)] + [(60, None, None)]
    spark.createDataFrame(texts, "doc_id long, source string, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = source_mix(spark, scratch).collect()
    assert sorted(r.doc_id for r in rows) == list(range(61))
    read = [r for r in rows if r.taken]
    assert rows[: len(read)] == read and all(r.position is None and not r.passes for r in rows[len(read) :])
    assert [r.position for r in read] == sorted(min(p.position for p in r.passes) for r in read)
