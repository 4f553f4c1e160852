"""Fingerprints against a plain count of bits, and their links against all pairs."""

from __future__ import annotations

import random
import re

from xxhash import xxh64_intdigest

from pagewise.llm.fingerprints import near_pairs, with_near_fingerprints
from pagewise.llm.queries import fingerprint_groups


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    size = min(size, len(words))
    passages = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] if words else []
    hashes = [xxh64_intdigest(p.encode(), 42) for p in passages]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """Component of each place in ``prints``, by comparing all of them."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_documents_match_all_pairs(spark, tmp_path):
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdeÉ") for _ in range(4))
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two one", " x\u00a0y z"]
    for length in (400, 90, 1500, 20_000):  # copies with few changed words
        base = [word() for _ in range(length)]
        for changes in (0, 0, 1, 1, 2, 3, 9):
            copy = base[:]
            for _ in range(changes):
                copy[pick.randrange(length)] = word()
            texts.append(" ".join(copy))
    pick.shuffle(texts)
    prints = [plain_fingerprint(text) for text in texts]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in fingerprint_groups(spark, str(tmp_path)).collect()}
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == smallest_reachable(prints)
    assert len(set(smallest_reachable(prints))) < len(set(prints))


def test_crowded_buckets_lose_no_pair(spark):
    pick = random.Random(6)
    centre = pick.getrandbits(64)
    prints = {centre}
    for _ in range(700):  # most share their upper half, so that buckets are cut again and again
        bits = pick.sample(range(12) if pick.random() < 0.7 else range(64), pick.randrange(1, 7))
        prints.add(centre ^ sum(1 << bit for bit in bits))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for small in (16, 64):
        found = near_pairs(table, small=small).collect()
        assert {tuple(row) for row in found} == wanted and len(found) == len(wanted)


def test_repeated_and_missing_ids(spark):
    rows = [(4, "a b c"), (4, "a b c"), (None, "a b c"), (2, "A b c"), (None, "alone here now"), (4, "quite another text")]
    found = with_near_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in found.collect()) == [
        (0, 0), (0, 2), (2, 2), (4, 2), (4, 2), (4, 4),
    ]
    assert with_near_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
