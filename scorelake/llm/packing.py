"""Pack tokenised documents into training sequences of a fixed length.

Bounded-space best fit: a sequence under construction (an open bin) is found
through a bitset with one bit per amount of free space, so the tightest fit takes
a few machine words whatever the number of bins.  A fixed number stays open; to
make room, the fullest closes first.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorelake.llm.common import bound_batches, read_table
from scorelake.llm.tokens import TextEncoder

CAPACITY = 2048
OPEN_BINS = 8192
# Pieces that wait to be placed longest first, which leaves the fewest gaps.
RUN = 4096


class BestFit:
    """Places lengths of 1 to ``capacity`` into numbered bins."""

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.limit = capacity, open_bins
        self.bins: list[deque[int]] = [deque() for _ in range(capacity + 1)]  # by free space
        self.free = 0  # bit f: a bin with f free places is open
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        number = self.bins[free].popleft()
        if not self.bins[free]:
            self.free &= ~(1 << free)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """(bin, offset in it)."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - free


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
                   open_bins: int = OPEN_BINS) -> DataFrame:
    """Tokenise documents (id, text), end each with id 0 and pack them.

    Returns a row per piece: (id, piece, start, length, ids, sequence_id, offset), ids as
    little-endian unsigned 32-bit numbers.  Only documents above ``capacity`` are cut, the odd rest first.  NULL
    and empty texts are the end mark alone.  Every input partition is packed on its
    own, without a shuffle; what it keeps is bounded by one batch of texts,
    ``open_bins`` and ``RUN`` pieces, and a repeated task gives the same bins.
    ``tokenizer_dir`` is where executors find the vocabulary, by default the
    folder in their TOKENIZER_DIR.
    """
    def pack(batches):
        encoder, bins = TextEncoder(tokenizer_dir), BestFit(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []

        def placed():
            waiting.sort(key=lambda piece: -piece[3])
            rows = [(*piece, first + number, offset) for piece in waiting
                    for number, offset in [bins.place(piece[3])]]
            waiting.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py(), end=0)
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    waiting.append((doc, piece, start, end - start, ids[start:end].tobytes()))
                    start, end, piece = end, end + capacity, piece + 1
                if len(waiting) >= RUN:
                    yield placed()
        if waiting:
            yield placed()

    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    return bound_batches(docs).select("id", "text").mapInArrow(
        pack, "id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each
    piece's ids."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return pack_documents(docs).select(F.col("id").alias("doc_id"), "piece", "start", "length",
                                       F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
