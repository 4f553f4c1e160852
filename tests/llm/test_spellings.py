"""Spelling groups against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

from pagewise.llm.spellings import letter_runs, spelling_groups


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(uses, factor=10):
    counts = {w: n for w, n in Counter(uses).items() if w and len(w) >= 7 and n >= 2}
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= factor * n:
            forms[word] = best
        rows[word] = [forms.get(word), None, n, len(near), counts[best] if word in forms else None]
    for word, row in rows.items():
        row[1] = word
        while row[1] in forms:
            row[1] = forms[row[1]]
    return rows


def edited(pick, word):
    at, letter = pick.randrange(len(word) + 1), pick.choice("abé")
    return pick.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]])


def test_matches_comparing_all_words(spark):
    pick = random.Random(8)
    uses = [None, "", "short", "short", "aaaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaa", "onlyonce"]
    for length in (7, 8, 9, 12, 30):
        for _ in range(6):
            word = "".join(pick.choice("abé") for _ in range(length))
            uses += [word] * pick.choice([3, 40, 400])
            for _ in range(12):
                word = edited(pick, word) if pick.random() < 0.3 else word
                uses += [edited(pick, word)] * pick.choice([1, 2, 2, 30])
    pick.shuffle(uses)
    table = spark.createDataFrame([(word,) for word in uses], "word string")
    wanted = plain_groups(uses)
    assert any(row[0] != row[1] for row in wanted.values() if row[0])
    for block in (5, 512):  # small blocks split the halves that many words share
        found = spelling_groups(table, block=block).collect()
        assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in found} == wanted and len(found) == len(wanted)


def test_runs_of_letters(spark):
    rows = [(1, "Straße GRÖSSERE2größere ÉCLAIRS×abc abcdefg"), (2, None), (None, "x" * 40_000), (3, "")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, word string")
    found = [tuple(row) for row in letter_runs(docs).collect()]
    assert found == [(1, "grÖssere"), (1, "größere"), (1, "Éclairs×abc"), (1, "abcdefg"), (None, "x" * 40_000)]


def test_no_words(spark):
    assert spelling_groups(spark.createDataFrame([], "word string")).count() == 0
