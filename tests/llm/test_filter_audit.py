"""The audit against a run of the filters in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pagewise.llm.queries import filter_interactions

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def plain_failures(docs):
    """The filters that each document fails."""
    failed = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        failed.append(
            {
                name
                for name, fails in {
                    "A": len(words) < 200,
                    "B": 100 * len(set(words)) < 50 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                    "D": re.search(r"[#$%&*|]", text),
                    "E": doc_id is not None and any((t or "") == text and i is not None and i < doc_id for i, t, _ in docs),
                }.items()
                if fails
            }
        )
    return failed


def plain_audit(docs, labels):
    failed, rows = plain_failures(docs), {}
    for part in {lang or "" for _, _, lang in docs}:
        mine = [(doc[0], fails) for doc, fails in zip(docs, failed) if (doc[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                out = [doc for doc in left if name in doc[1]]
                redundant = sum(name in fails for _, fails in mine) - len(out)
                left = [doc for doc in left if name not in doc[1]]
                unique = sum(fails == {name} for _, fails in mine)
                good, toxic = (sum(labels.get(i, (0, 0))[kind] == 1 for i, _ in out) for kind in (0, 1))
                rows[part, order, step] = [len(left), len(out), redundant, unique, good, toxic]
                total[name] += len(out)
        for (at, order, step), row in rows.items():
            if at == part:
                row.append(total[order[step - 1]])
    return rows


def test_matches_running_every_order(spark, tmp_path):
    pick = random.Random(3)
    texts = [None, "", " \n", "$", "One two"]
    for _ in range(60):
        words = [f"w{pick.randrange(pick.choice([60, 5000]))}" for _ in range(pick.choice([20, 199, 200, 260]))]
        text = " ".join(words) + pick.choice(["", "", " 50%", " |"])
        texts.append(text.upper() if pick.random() < 0.3 else text)
    texts += pick.choices(texts, k=40)
    docs = [(i if i % 17 else None, text, pick.choice(["en", "de", None, ""])) for i, text in enumerate(texts)]
    docs.append((1, texts[1], "only one"))
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(1, 80) if i % 17}
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *both) for i, both in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    found = filter_interactions(spark, str(tmp_path)).collect()
    wanted = plain_audit(docs, labels)
    assert {(r.part, r.filter_order, r.step): [r[c] for c in [*COLUMNS, "shapley"]] for r in found} == wanted
    assert len(found) == len(wanted)


def test_no_documents_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_interactions(spark, str(tmp_path)).collect() == []
