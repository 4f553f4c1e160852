"""Raw files read exactly as they lie, whatever their names.

Spark's own readers skip names that begin with ``_`` or ``.`` and may end lines
at a carriage return.  Here every file below a folder is listed, cut into byte
ranges and read by the tasks; only a line feed ends a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A task reads about so much; larger files are split.
RANGE_BYTES = 128 << 20
_CHUNK = 4 << 20
_ROWS = 10_000


def list_files(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """``(uri, bytes, modified)`` of every file at or below ``root``; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(path):
        return []
    found, entries = [], system.listFiles(path, True)
    while entries.hasNext():
        entry = entries.next()
        if not entry.getPath().getName().endswith(".crc"):
            found.append((entry.getPath().toString(), entry.getLen(), entry.getModificationTime()))
    return sorted(found)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as every task can open it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that ``uri`` names, and the path there."""
    return fs.FileSystem.from_uri(uri if "://" in uri else uri.removeprefix("file:"))


def raw_files(spark: SparkSession, root: str) -> DataFrame:
    """``name, uri, bytes`` of every file below ``root``; the name is the path from there.

    A task lists the files, so that they don't pass through the driver.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (uri for batch in batches for uri in batch["root"].to_pylist()):
            system, path = file_system(folder)
            files = system.get_file_info(fs.FileSelector(path, allow_not_found=True, recursive=True))
            for at in range(0, len(files), _ROWS):
                some = [file for file in files[at : at + _ROWS] if file.is_file and not file.path.endswith(".crc")]
                paths = [file.path for file in some]
                yield pa.RecordBatch.from_pydict(
                    {
                        "name": pa.array([name.removeprefix(path).lstrip("/") for name in paths], pa.string()),
                        "uri": pa.array([folder.removesuffix(path) + name for name in paths], pa.string()),
                        "bytes": pa.array([file.size for file in some], pa.int64()),
                    }
                )

    folders = spark.createDataFrame([(qualified(spark, root).rstrip("/"),)], "root string")
    return folders.mapInArrow(found, "name string, uri string, bytes long")


def raw_lines(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``name, line`` for every line of ``files``, bytes unchanged.

    Text after the last line feed is a line too, unless it is empty.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.where("bytes > 0").select("name", "uri", F.explode(starts).alias("start"))
    tasks = files.agg(F.ceil(F.sum("bytes") / range_bytes)).first()[0] or 1
    dealt = ranges.repartition(max(tasks, files.sparkSession.sparkContext.defaultParallelism))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, lines, size = [], [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for some in _lines_from(row["uri"], row["start"], row["start"] + range_bytes):
                names += [row["name"]] * len(some)
                lines += some
                size += sum(map(len, some))
                if size >= _CHUNK or len(lines) >= _ROWS:  # small files share a batch
                    yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string()), "line": pa.array(lines, pa.binary())})
                    names, lines, size = [], [], 0
        yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string()), "line": pa.array(lines, pa.binary())})

    return dealt.mapInArrow(read, "name string, line binary").select("name", F.col("line").cast("string").alias("line"))


def _lines_from(uri: str, start: int, end: int) -> Iterator[list[bytes]]:
    """The lines that begin at ``start`` or later and before ``end``, some at a time."""
    system, path = file_system(uri)
    with system.open_input_file(path) as file:
        at = max(start - 1, 0)  # the byte before tells whether a line begins here
        file.seek(at)
        skipping, rest = start > 0, b""
        while at < end or rest or skipping:
            chunk = file.read(_CHUNK)
            if not chunk:
                break
            if skipping:
                cut = chunk.find(b"\n")
                at, chunk = at + (cut + 1 or len(chunk)), chunk[cut + 1 :] if cut >= 0 else b""
                skipping = cut < 0
                if skipping:
                    continue
            lines = (rest + chunk).split(b"\n")
            rest = lines.pop()
            found = []
            for line in lines:
                if at >= end:
                    break
                found.append(line)
                at += len(line) + 1
            if found:
                yield found
            if at >= end:
                return
        if rest and at < end:
            yield [rest]
