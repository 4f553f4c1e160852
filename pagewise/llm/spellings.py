"""Group spelling variants: words that differ in one character.

Words are compared through a bit-sliced index: for each position and letter, a
bitset of the words that have this letter there.  Reading a word letter by
letter, a few bit operations keep the set of all indexed words that agree so
far, and the sets that agree but for one replaced, one additional or one
missing character, whose letters are looked up one position further or earlier.

The vocabulary is not compared with itself as a whole.  One edit leaves the
first or the last half of a word as it is, so words are indexed together only
where they share such a half.  Halves that very many words share are indexed in
blocks of bounded size, and each block is read against every other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from pagewise.llm.components import saved

#: About so many words are indexed at once.  Thousands of blocks travel to Python together.
BLOCK = 512

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NEAR = (
    T.StructType()
    .add("word", T.StringType())
    .add("n_near", T.LongType())
    .add("form_n", T.LongType())
    .add("form", T.StringType())
)


def letter_runs(docs: DataFrame, least_length: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, word``: each run of at least so many letters (Latin-1), with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least_length},}}"), F.lit(0))
    return docs.select(doc_id, F.explode(runs).alias("word")).select(
        F.col(doc_id).alias("doc_id"), F.translate("word", _CAPITALS, _SMALL).alias("word")
    )


def spelling_groups(
    uses: DataFrame, word: str = "word", least_length: int = 7, least_uses: int = 2, factor: int = 10, block: int = BLOCK
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word used often enough.

    ``uses`` has a row for each use of a word; null and shorter words are left
    out.  ``n`` counts a word's uses and ``n_near`` the words that differ from
    it by one inserted, deleted or replaced character.  ``form`` is the most
    used of these (the first in code-point order among equals) if it is used at
    least ``factor`` times as often, and ``root`` where following the forms
    ends: the word itself if it has none.
    """
    if factor < 2 or least_length < 2:
        raise ValueError("forms must be used more often than the word, and words have two halves")
    words = uses.select(F.col(word).alias("word")).where(F.length("word") >= least_length)
    words = saved(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_uses))
    found = near_words(words, least_length, block)
    found = words.join(found, "word", "left").withColumn("usual", F.col("form_n") >= factor * F.col("n"))
    found = saved(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("usual"), F.col("form")).alias("form"),
            F.when(F.col("usual"), F.col("form_n")).alias("form_n"),
        )
    )
    roots = _followed(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_words(words: DataFrame, least_length: int, block: int = BLOCK) -> DataFrame:
    """``word, n_near, form_n, form`` of the distinct ``word, n`` that have near words."""
    length = F.length("word")
    sides = F.array(
        *[
            F.struct(size.alias("size"), F.lit(head).alias("head"), half.alias("half"))
            for size in (length, length - 1)  # of the shorter word of a pair
            for head, half in (
                (True, F.substring("word", F.lit(1), F.floor(size / 2).cast("int"))),
                (False, F.substring("word", -F.floor(size / 2).cast("int"), F.floor(size / 2).cast("int"))),
            )
        ]
    )
    key = ["size", "head", "half"]
    placed = words.select("word", "n", F.inline(sides)).where(F.col("size") >= least_length)
    placed = placed.withColumn("shared", F.count("*").over(Window.partitionBy(*key))).where("shared > 1")
    blocks = placed.groupBy(*key, F.pmod(F.xxhash64("word"), F.ceil(F.col("shared") / block)).alias("block"))
    blocks = saved(blocks.agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("uses")))
    read = blocks.select(*key, F.col("words").alias("read"))
    compare = F.arrow_udf(_compare, T.ArrayType(_NEAR))
    near = read.join(blocks, key).select(F.inline(compare("size", "head", "read", "words", "uses")))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return near.select("word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form"))


def _followed(roots: DataFrame) -> DataFrame:
    """Links ``word, root`` followed to their ends.

    Every turn doubles the steps taken.  A form is used several times as often
    as its word, so there are no circles and only a few steps.
    """
    while True:
        roots = saved(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


class _Index:
    """Bitsets over words, the most used one in the lowest bit."""

    def __init__(self, words: list[str], uses: list[int]):
        self.ranked = sorted(zip(uses, words), key=lambda entry: (-entry[0], entry[1]))
        self.everything = (1 << len(words)) - 1
        self.letters = defaultdict(int)
        self.lengths = defaultdict(int)
        for place, (_, word) in enumerate(self.ranked):
            self.lengths[len(word)] |= 1 << place
            for at, letter in enumerate(word):
                self.letters[at, letter] |= 1 << place

    def near(self, word: str, size: int, head: bool) -> int:
        """The words one edit from ``word``; the shorter of both has ``size`` characters.

        Unless ``head``, words that share the first half with it are left out:
        they are found where first halves are compared.
        """
        letters = self.letters
        same, replaced, longer, shorter, shared = self.everything, 0, 0, 0, 0
        for at, letter in enumerate(word):
            if at == size // 2 and not head:
                shared = same
            here = letters.get((at, letter), 0)
            replaced = (replaced & here) | (same & ~here)
            longer = (longer | same) & letters.get((at + 1, letter), 0)
            shorter = (shorter & letters.get((at - 1, letter), 0)) | same
            same &= here
        if len(word) > size:
            found = shorter & self.lengths[size]
        else:
            found = (replaced & self.lengths[size]) | ((longer | same) & self.lengths[size + 1])
        return found & ~shared


def _compare(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """For each row, the near words of all words read among those indexed."""
    for batch in batches:
        rows = []
        for size, head, read, words, uses in zip(*batch):
            index, size, head = _Index(words.as_py(), uses.as_py()), size.as_py(), head.as_py()
            row = []
            for word in read.as_py():
                if found := index.near(word, size, head):
                    n, form = index.ranked[(found & -found).bit_length() - 1]
                    row.append({"word": word, "n_near": found.bit_count(), "form_n": n, "form": form})
            rows.append(row)
        yield pa.array(rows, to_arrow_type(T.ArrayType(_NEAR)))


_compare.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
