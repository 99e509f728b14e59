"""Array-at-a-time text helpers for tasks that receive Arrow batches.

A batch's texts are one UTF-8 buffer with offsets.  The functions here find
words and lines in that buffer and hash them with a few NumPy passes, so no
Python object is made per word.

Words are maximal runs of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  Hashes are 64 bits wide and fold A-Z to a-z
unless told otherwise; they are equal for equal words on every machine.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.session import ship_package

CHUNK_BYTES = 1 << 18
_BREAK = np.zeros(256, bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True
_EXACT = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chain(h: np.ndarray, k: int) -> np.ndarray:
    """Hash of every window of ``k`` consecutive entries of ``h`` (empty if there are fewer)."""
    n = len(h) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = h[:n].copy()
    for j in range(1, k):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + h[j:j + n])
    return out


def _powers(n: int) -> np.ndarray:
    p = np.full(max(n, 1), _STEP)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


class Pieces:
    """Words or lines of a chunk of texts: where they lie and what they hash to."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, inside: np.ndarray, table: np.ndarray):
        first = inside.copy()
        last = inside.copy()
        if len(data):
            cut = bounds[1:-1]
            cut = cut[(cut > 0) & (cut < len(data))]
            apart = np.zeros(len(data), bool)  # a text starts here
            apart[cut] = True
            first[1:] &= ~inside[:-1] | apart[1:]
            last[:-1] &= ~inside[1:] | apart[1:]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        self.at = np.searchsorted(self.start, bounds)  # pieces of text i: at[i] to at[i + 1]
        n = len(self.start)
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(self.at))
        self._sum = np.zeros(len(data) + 1, np.uint64)
        if n:
            head, longest = self.start[0], int((self.end - self.start).max())
            place = np.arange(len(data) - head, dtype=np.int32)
            place -= np.repeat((self.start - head).astype(np.int32), np.diff(self.start, append=len(data)))
            value = table[data[head:]]
            value *= _powers(longest + 1)[np.minimum(place, longest, out=place)]
            value *= inside[head:]
            np.cumsum(value, out=self._sum[head + 1:])

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        return mix(self._sum[self.end] - self._sum[self.start] + (self.end - self.start).astype(np.uint64))

    def prefixes(self, k: int) -> np.ndarray:
        """Hash of the first ``k`` bytes of each piece (of all of a shorter one)."""
        end = np.minimum(self.start + k, self.end)
        return mix(self._sum[end] - self._sum[self.start] + np.uint64(k * 7919 + 1))


def words(data: np.ndarray, bounds: np.ndarray, fold: bool = True) -> Pieces:
    return Pieces(data, bounds, ~_BREAK[data], _FOLDED if fold else _EXACT)


def lines(data: np.ndarray, bounds: np.ndarray) -> Pieces:
    """Non-empty lines, split at newlines only."""
    return Pieces(data, bounds, data != 10, _EXACT)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's bounds in them; NULL reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, wide, len(texts) + 1, texts.offset * np.dtype(wide).itemsize).astype(np.int64)
    low, high = int(bounds[0]), int(bounds[-1])
    raw = np.frombuffer(data, np.uint8, high - low, low) if high > low else np.empty(0, np.uint8)
    return raw, bounds - low


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last + 1, bytes, bounds) of runs of whole texts of about ``limit`` bytes.

    A longer text comes alone.  This bounds the memory of the NumPy passes.
    """
    data, bounds = buffer_of(texts)
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, "right")) - 1)
        j = min(j, n)
        yield i, j, data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
        i = j


def give_back() -> None:
    """Return freed memory to the system: Spark keeps idle workers, whose memory then adds up with that of the next step."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def map_texts(df: DataFrame, schema: str, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch] | pa.RecordBatch]) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``df``; it returns one batch or several."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = work(batch)
            if isinstance(out, pa.RecordBatch):
                yield out
            else:
                yield from out
        give_back()

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, text: Column, outs: dict[str, str], work: Callable[[pa.Array], Iterator[list[pa.Array]]]) -> DataFrame:
    """Add columns ``outs`` (name and type), which ``work`` makes from ``text`` for one run of rows after another.

    Existing columns of these names, in any case, are replaced; all others stay, whatever their names.
    """
    replaced = {name.lower() for name in outs}
    rest = [c for c in df.columns if c.lower() not in replaced]
    # under way, all columns have names of their own
    given = df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)], text.alias("text"))
    schema = given.select(*given.columns[:-1], *[F.lit(None).cast(kind).alias(f"out{i}") for i, kind in enumerate(outs.values())]).schema

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        at = 0
        for columns in work(batch.columns[-1]):
            n = len(columns[0])
            yield pa.RecordBatch.from_arrays([*[c.slice(at, n) for c in batch.columns[:-1]], *columns], names=schema.names)
            at += n

    return map_texts(given, schema, run).toDF(*rest, *outs)


def fold_of(key: Column, folds: int) -> Column:
    """Fold 0 to ``folds - 1`` of a row, from the CRC-32 of its key as text (NULL reads as '')."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def documents(spark, base_dir: str) -> DataFrame:
    """The ``documents`` table below ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")
