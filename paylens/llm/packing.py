"""Packing documents into training windows by the sum-of-squares rule.

Every task packs the rows of its own partition, one document at a time.  Ids
beyond whole windows go where they leave the *counts of partly filled windows
by fill level* with the smallest sum of squares.  That keeps windows of all
levels at hand, so that something fits every later document.  The counts are an
array with one entry per level, so a document costs one pass over it.

Windows that are still open at the end, or when ``MOST_OPEN`` of them are, are
filled from one another: documents in the emptiest ones are cut to close the
fullest.  What a task has left then is less than a window; it is cut at powers
of two, a length that needs no padding.  So no window is padded.

NULL and empty texts consist of the end mark only.  Repeated rows and ties are
packed as often as they occur.  A text longer than a window spans several.  An
empty table gives no pieces.  Other columns are not read.
"""

from __future__ import annotations

import base64
import json
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import texts
from paylens.session import ship_package

WINDOW = 2048
END = 1
MOST_OPEN = 4096  # windows a task holds open: at most 8 bytes x WINDOW each
OUT_BYTES = 4 << 20  # results a task gathers before it hands them on
PIECE_BYTES = 200  # memory of a piece beside its ids
# how byte-level vocabularies of this kind cut a text into words
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Ids of a byte-level vocabulary, equal to those of the ``tokenizers`` library and faster.

    ``spec`` is the text of a ``tokenizer.json`` file, ``ranks`` that of the same vocabulary as ranks.
    """

    def __init__(self, spec: str, ranks: str):
        self.spec = spec
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        special = {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}
        self.fast = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # it gives up on about a million blanks in a row
            whole = tokenizers.Tokenizer.from_str(self.spec)
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)


def read_encoder(folder: str, name: str = "byte_bpe_50k") -> Encoder:
    """Read a vocabulary on the driver; it takes a few megabytes for any corpus."""
    with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as spec, open(os.path.join(folder, f"{name}.tiktoken"), encoding="ascii") as ranks:
        return Encoder(spec.read(), ranks.read())


# a piece is (document, first id's place in it, ids), a window a list of pieces
Piece = tuple[int, int, np.ndarray]


class Packer:
    """Places pieces into windows of ``size`` ids; finished windows are returned."""

    def __init__(self, size: int = WINDOW, most_open: int = MOST_OPEN):
        self.size, self.most_open = size, most_open
        self.count = np.zeros(size, np.int64)  # open windows by fill level; level 0 is a new one
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]

    def level_for(self, n: int) -> int:
        """The fill level at which ``n`` ids leave the smallest sum of squared counts (the fullest of equal ones)."""
        last = self.size - n
        change = np.empty(last + 1, np.int64)
        # a window moves from level h to h + n: one more there, one less here
        change[:last] = 2 * (self.count[n:] - self.count[:last]) + 2
        change[last] = 1 - 2 * self.count[last]
        change[1:][self.count[1:last + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.count[n] + 1
        return last - int(np.argmin(change[::-1]))

    def add(self, document: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            yield [(document, start, ids[start:start + self.size])]
        if whole == len(ids):
            return
        # a copy, so that the rest of a long document can be freed
        piece = (document, whole, ids[whole:].copy())
        level = self.level_for(len(piece[2]))
        window = []
        if level:
            window = self.open[level].pop()
            self.count[level] -= 1
        window.append(piece)
        level += len(piece[2])
        if level == self.size:
            yield window
            return
        self.open[level].append(window)
        self.count[level] += 1
        if self.count.sum() > self.most_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Fill the fullest windows from the emptiest; cut what is left at powers of two."""
        left = deque((level, window) for level in range(self.size - 1, 0, -1) for window in self.open[level])
        spare: list[Piece] = []
        while left:
            level, window = left.popleft()
            while level < self.size and (spare or left):
                spare = spare or left.pop()[1]
                document, start, ids = spare.pop()
                fits = self.size - level
                if len(ids) > fits:
                    spare.append((document, start + fits, ids[fits:]))
                window.append((document, start, ids[:fits]))
                level += len(window[-1][2])
            if level == self.size:
                yield window
            else:
                spare = window
        n = sum(len(ids) for _, _, ids in spare)
        while n:
            fits = 1 << n.bit_length() - 1
            n -= fits
            window = []
            while fits:
                document, start, ids = spare.pop()
                if len(ids) > fits:
                    spare.append((document, start + fits, ids[fits:]))
                window.append((document, start, ids[:fits]))
                fits -= len(window[-1][2])
            yield window
        self.count[:] = 0
        self.open = [[] for _ in range(self.size)]


def pack(docs: DataFrame, encoder: Encoder, key: str = "doc_id", text: str = "text", size: int = WINDOW, end: int = END) -> DataFrame:
    """The pieces of all documents: ``key``, ``start``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``ids`` are little-endian unsigned 32-bit integers.  ``sequence_id`` is
    distinct over all tasks, ``offset`` the place in that sequence.  The rows of
    a partition must come in the same order if a task is repeated, as those of
    stored tables do.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(encoder)
    given = docs.select(F.spark_partition_id().alias("part"), F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, keys, totals = Packer(size), {}, {}
        rows, waiting, sequence, document, type_of_key = [], 0, 0, 0, None

        def table() -> pa.RecordBatch:
            where, start, ids, of, offset = zip(*rows)
            out = pa.RecordBatch.from_arrays([
                pa.array([keys[d] for d in where], type_of_key), pa.array(start, pa.int64()), pa.array(ids, pa.binary()),
                pa.array([totals[d] for d in where], pa.int64()), pa.array(of, pa.int64()), pa.array(offset, pa.int64())],
                names=[key, "start", "ids", "doc_tokens", "sequence_id", "offset"])
            rows.clear()
            # documents that still have ids in open windows
            held = {d for level in packer.open for window in level for d, _, _ in window} | {document}
            for d in keys.keys() - held:
                del keys[d], totals[d]
            return out

        def store(windows: Iterator[list[Piece]]) -> None:
            nonlocal waiting, sequence
            for window in windows:
                offset = 0
                for d, start, ids in window:
                    rows.append((d, start, ids.astype("<u4").tobytes(), sequence, offset))
                    offset += len(ids)
                sequence, waiting = sequence + 1, waiting + 4 * offset + PIECE_BYTES * len(window)

        for batch in batches:
            type_of_key = batch.column(1).type
            if not sequence and batch.num_rows:
                sequence = batch.column(0)[0].as_py() << 33
            for i in range(batch.num_rows):
                document += 1
                ids = np.append(shared.value.encode(batch.column(2)[i].as_py()), np.uint32(end))
                keys[document], totals[document] = batch.column(1)[i].as_py(), len(ids)
                store(packer.add(document, ids))
                if waiting > OUT_BYTES:
                    yield table()
                    waiting = 0
        store(packer.close())
        if rows:
            yield table()
        texts.give_back()

    kind = docs.schema[key].dataType.simpleString()
    return given.mapInArrow(run, f"`{key}` {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, and a checksum of its ids."""
    pieces = pack(texts.documents(spark, base_dir), read_encoder(os.environ["TOKENIZER_DIR"]))
    return pieces.select("doc_id", "start", F.expr("cast(octet_length(ids) / 4 as bigint)").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
