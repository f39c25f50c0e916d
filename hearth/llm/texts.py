"""Shared pieces of the text operators: Arrow passes over a text column, words and their hashes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.session import scratch_path

ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()), "array<double>": pa.list_(pa.float64()),
}


def column(name: str):
    """The column called exactly ``name``, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(columns: list[str], names) -> list[str]:
    """``columns`` less those that share a name (in any case) with ``names``."""
    taken = {n.lower() for n in names}
    return [c for c in columns if c.lower() not in taken]


def unused(name: str, columns: list[str]) -> str:
    """``name``, with as many underscores after it as make it differ from all ``columns``."""
    while not without([name], columns):
        name += "_"
    return name


def map_texts(df: DataFrame, text_col: str, result: dict[str, str], compute: Callable[[list], tuple],
              keep: list[str], beside: list[str] = ()) -> DataFrame:
    """The ``keep`` columns of ``df`` beside columns computed from its texts, one Arrow batch at a time.

    ``result`` maps new column names to their types; ``compute`` takes the batch's
    texts as UTF-8 bytes (or None), then the values of the columns ``beside``, and returns
    one sequence per new column. A kept column whose name a result column also has gives
    way to it.
    """
    kept = without(keep, result)
    source = df.select(*[column(c).alias(f"kept_{i}") for i, c in enumerate(kept)], *[column(c).alias(f"beside_{i}") for i, c in enumerate(beside)],
                       column(text_col).cast("binary").alias("text_bytes"))
    fields = [T.StructField(n, T._parse_datatype_string(t)) for n, t in result.items()]
    schema = T.StructType([*(T.StructField(c, f.dataType) for c, f in zip(kept, source.schema.fields)), *fields])
    types, names = [ARROW_TYPES[t] for t in result.values()], [*kept, *result]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = compute(batch.column(batch.num_columns - 1).to_pylist(),
                              *[batch.column(len(kept) + i).to_pylist() for i in range(len(beside))])
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *arrays], names=names)

    return source.mapInArrow(run, schema)


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered for up to ``limit`` different words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash for each run of ``n`` consecutive words.

    A polynomial of the words' hashes, put together from runs of 1, 2, 4, ... words.
    """
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    factor, runs, size, total, done = 0x9E3779B97F4A7C15, hashes, 1, np.zeros(count, np.uint64), 0
    while size <= n:
        if n & size:
            total = total * np.uint64(factor) + runs[done:done + count]
            done += size
        if 2 * size <= n:
            runs = runs[:-size] * np.uint64(factor) + runs[size:]
        factor, size = factor * factor % 2**64, 2 * size
    return mixed(total)


def running_least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` consecutive values."""
    if len(values) < n:
        return values[:0]
    least, size = values, 1
    while 2 * size <= n:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return np.minimum(least[:len(values) - n + 1], least[n - size:n - size + len(values) - n + 1])


_SPACE_AFTER_TEXT = re.compile(r"(?<=\S) ")
_SPACE_AFTER_SPACE = re.compile(r"\s ")


def split_at_spaces(text: str) -> list[str]:
    """``text`` cut at every single space that follows a character other than white space.

    Each part but the first has lost that leading space. Byte-level BPE splits a text
    before such a space in any case, so the parts can be encoded one by one.
    """
    return _SPACE_AFTER_TEXT.split(text) if _SPACE_AFTER_SPACE.search(text) else text.split(" ")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that later joins know its size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
