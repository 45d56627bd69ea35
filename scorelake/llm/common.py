"""Helpers that several text operators share."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorelake.session import work_path

# Texts are handled in runs of about this many bytes, which bounds the memory
# of the vectorised steps whatever the size of an Arrow batch.
CHUNK_BYTES = 1 << 19


# Bytes of text that go to a Python worker at once, whatever the number of rows.
BATCH_BYTES = 4 << 20


def bound_batches(df: DataFrame) -> DataFrame:
    """Let the session cut Arrow batches by size too, so that a run of long texts
    doesn't fill an executor's memory; returns ``df``."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read
    it back: later steps neither recompute it nor depend on its executors."""
    path = work_path(df.sparkSession, "text", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete a table that ``stored`` wrote and that nothing needs any more."""
    for folder in {file.rpartition("/")[0] for file in df.inputFiles()}:
        store, place = fs.FileSystem.from_uri(folder)
        store.delete_dir(place)


def join_ids(df: DataFrame, ids: DataFrame, on: str | list[str], how: str = "inner",
             broadcast_bytes: int = 32 << 20) -> DataFrame:
    """Join a stored table of narrow rows: broadcast while its files stay within
    ``broadcast_bytes``, an ordinary shuffled join beyond."""
    files = ids.inputFiles()
    size = df.sparkSession.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] if files else 0
    return df.join(F.broadcast(ids) if size <= broadcast_bytes else ids, on, how)


def text_runs(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts: (first row, UTF-8 bytes,
    offsets).  NULL counts as an empty text.  A text longer than ``size`` makes
    a run of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


# --- fingerprints of byte spans -------------------------------------------
#
# A text's prefix sums of value(byte) * BASE**position, modulo 2**64, give the
# fingerprint of any span with one subtraction; multiplying by the inverse power
# makes it independent of where the span starts.

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        gc.collect()  # a worker's earlier tasks left tables of their own, in reference cycles
        steps = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 2 * CHUNK_BYTES:
            _POWERS[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that all bits depend on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the spans [start, end) of the summed bytes."""
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(sums))[start]
               + (end - start).astype(np.uint64))


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE,
                cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of a run of texts (A-Z lower-cased, split at the
    bytes ``between`` and before the places ``cuts``), and each text's first word's
    index, with the total last."""
    n = len(data)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~between[data]
    starts, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    edges = offsets if cuts is None else np.concatenate([offsets, cuts])
    edges = edges[(edges > 0) & (edges < n)]
    starts[edges] |= solid[1:-1][edges]
    ends[edges - 1] |= solid[1:-1][edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return span_hashes(prefix_sums(_LOWER[data]), start, end), np.searchsorted(start, offsets)


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct fingerprints of ``size`` consecutive words; a
    shorter text is one shingle, one without words has none."""
    joined = words.copy()
    for k in range(1, min(size, len(words))):
        joined[:-k] = mix(joined[:-k] * np.uint64(3) + words[k:])
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= size:
            yield np.unique(joined[lo:hi - size + 1])
        elif hi > lo:
            h = words[lo:lo + 1] + np.uint64(hi - lo)
            for k in range(lo + 1, hi):
                h = mix(h * np.uint64(5) + words[k])
            yield h
        else:
            yield words[:0]
