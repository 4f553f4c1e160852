"""Secret spans against plain regular expressions over whole texts.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib

from pagewise.llm.secrets import redacted, with_secrets

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def expected(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def test_matches_plain_expressions(spark):
    pick = random.Random(3)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", "AKIA", "AKIA" + "Q7" * 9, "0f" * 12, "AB" * 3,
             "ab1", ":", "=", " ", " = ", "'", '"', "é", "x_y.z/9", "\n", "K", "ſecret", "-", "f" * 30]
    texts = ["".join(pick.choice(parts) for _ in range(n)) for n in [1, 3, 10, 60] * 100]
    texts += [None, "", "0" * 100_000, "tokentoken=" * 2000 + "abcdef"]
    rows = with_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(s) for s in row.secrets] == expected(row.text), row.text


def checked(prefix, body):
    number, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = BASE62[digit] + digits
    return prefix + body + digits


def test_checksums_decide(spark):
    good = checked("ghp_", "Zz9" * 10)
    bad = good[:-1] + ("a" if good[-1] != "a" else "b")
    rows = with_secrets(spark.createDataFrame([(f"é {good} and {bad}",)], "text string"))
    (row,) = rows.withColumn("clean", redacted("text", "secrets")).collect()
    assert [tuple(s) for s in row.secrets] == [("checked", 2, 2 + len(good))]
    assert row.clean == f"é [secret] and {bad}"


def test_redaction_keeps_texts_without_secrets(spark):
    docs = spark.createDataFrame([(None,), ("",), ("plain",), ("a token=0123456789abcdef0123456789abcdef b",)], "text string")
    clean = [r.clean for r in with_secrets(docs).select(redacted("text", "secrets").alias("clean")).collect()]
    assert clean == [None, "", "plain", "a [secret] b"]
