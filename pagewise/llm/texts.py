"""Helpers shared by the text operators: byte-wise words and per-text functions.

Texts reach Python as UTF-8 bytes.  Lower-casing and splitting bytes touches
ASCII only, so letters outside A-Z stay as they are, and it is several times
faster than doing the same on decoded strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Results leave Python after so many texts, so that long lists of them don't add up.
PIECE = 128

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORDS = bytes(_LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def lower(text: bytes) -> bytes:
    """``text`` with A-Z in lower case."""
    return text.translate(_LOWER)


def folded(text: bytes) -> bytes:
    """``text`` in lower case, with spaces for all but letters, digits and non-ASCII characters."""
    return text.translate(_WORDS)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return folded(text).split()


def code_points(text: bytes, offsets: list[int]) -> list[int]:
    """Byte offsets as character offsets."""
    if text.isascii():
        return offsets
    starts = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    before = np.concatenate(([0], np.cumsum(starts)))
    return before[offsets].tolist()


def per_text(prepare: Callable[[], Callable[[bytes], tuple]], fields: str) -> Callable[[Column], Column]:
    """A column function from a text to a struct of ``fields`` (a DDL string).

    ``prepare`` runs once per task and returns the function applied to each
    text; a null text counts as empty.
    """
    struct = T.StructType.fromDDL(fields)
    kinds = [to_arrow_type(f.dataType) for f in struct]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = prepare()
        for batch in batches:
            for start in range(0, max(1, len(batch)), PIECE):
                rows = [scan(text.as_py() or b"") for text in batch.slice(start, PIECE)]
                columns = zip(*rows) if rows else [[] for _ in kinds]
                yield pa.StructArray.from_arrays(
                    [pa.array(list(c), kind) for c, kind in zip(columns, kinds)], names=struct.names
                )

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    function = F.arrow_udf(run, struct)
    return lambda text: function(text.cast("string").cast("binary"))
