"""Token ids in compact binary files, in document order.

Ids lie in blocks of 4,096 in the patched frame-of-reference form: a block stores its
least id, then each id's distance from it in as many bits as most distances need.  The
few larger ones keep their upper bits in a list of exceptions.  An index of block starts
and document ends closes the file, so a reader decodes only the blocks it asks for.

A file, all numbers little-endian:

    magic                     8 bytes
    blocks                    least id u32, ids u16, exceptions u16, bits per id u8;
                              distances packed from the lowest bit; exceptions' places
                              u16 each, then their upper bits u32 each
    block starts              u64 each, and where the last one ends
    document ids              i64 each, ascending
    document ends             u64 each: ids in the file up to there
    blocks, documents, documents without an id (they come first)    u64 each
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from scorelake.llm.common import bound_batches, read_table, stored
from scorelake.llm.tokens import TextEncoder
from scorelake.session import work_path

MAGIC = b"TOKPFOR1"
BLOCK = 4096
# Share of a block's distances that the packed width must hold.
COVERED = 0.95
# A file closes at the end of the document that brings it to this many ids.
FILE_IDS = 1 << 25
# Ids decoded at once when a file is read through.
READ_IDS = 1 << 20
HEAD, TAIL = "<IHHB", "<QQQ"
HEAD_BYTES, TAIL_BYTES = struct.calcsize(HEAD), struct.calcsize(TAIL)


def pack_block(ids: np.ndarray) -> bytes:
    """One block of 1 to ``BLOCK`` unsigned 32-bit ids."""
    least = ids.min()
    rest = (ids - least).astype("<u4")
    typical = int((len(rest) - 1) * COVERED)
    width = int(np.partition(rest, typical)[typical]).bit_length()
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    upper = rest.astype(np.uint64) >> np.uint64(width)
    places = np.flatnonzero(upper)
    return b"".join([struct.pack(HEAD, int(least), len(ids), len(places), width), np.packbits(bits, bitorder="little").tobytes(),
                     places.astype("<u2").tobytes(), upper[places].astype("<u4").tobytes()])


def unpack_block(data: bytes) -> np.ndarray:
    least, n, exceptions, width = struct.unpack_from(HEAD, data)
    packed = (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, packed, HEAD_BYTES), count=n * width,
                                    bitorder="little").reshape(n, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    at = HEAD_BYTES + packed
    places = np.frombuffer(data, "<u2", exceptions, at)
    ids[places] |= np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions) << np.uint32(width)
    return ids + np.uint32(least)


class TokenWriter:
    """Writes one file; documents come in ascending order of their ids, NULL first."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        store.create_dir(place.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(place)
        self.out.write(MAGIC)
        self.starts, self.docs, self.ends = [len(MAGIC)], [], []
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.docs.append(doc)
        self.ends.append(self.written + self.held)
        if self.held >= BLOCK:
            self._blocks(self.held // BLOCK * BLOCK)

    def _blocks(self, upto: int) -> None:
        ids = np.concatenate(self.waiting)
        for at in range(0, upto, BLOCK):
            block = pack_block(ids[at:min(at + BLOCK, upto)])
            self.out.write(block)
            self.starts.append(self.starts[-1] + len(block))
        self.waiting, self.held, self.written = [ids[upto:]], self.held - upto, self.written + upto

    def close(self) -> None:
        if self.held:
            self._blocks(self.held)
        unnamed = self.docs.count(None)
        self.out.write(b"".join([np.array(self.starts, "<u8").tobytes(), np.array([d or 0 for d in self.docs], "<i8").tobytes(),
                                 np.array(self.ends, "<u8").tobytes(), struct.pack(TAIL, len(self.starts) - 1, len(self.docs), unnamed)]))
        self.out.close()


class TokenReader:
    """Reads any range of a file's ids, or its documents one after another."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(place)
        size = self.file.size()
        blocks, docs, self.unnamed = struct.unpack(TAIL, self.file.read_at(TAIL_BYTES, size - TAIL_BYTES))
        length = 8 * (blocks + 1 + 2 * docs)
        index = self.file.read_at(length, size - TAIL_BYTES - length)
        self.starts = np.frombuffer(index, "<u8", blocks + 1).astype(np.int64)
        self.docs = np.frombuffer(index, "<i8", docs, 8 * (blocks + 1))
        self.ends = np.frombuffer(index, "<u8", docs, 8 * (blocks + 1 + docs)).astype(np.int64)
        if self.file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{path} is no token file")

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end``."""
        if start >= end:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (end - 1) // BLOCK + 1
        data = self.file.read_at(int(self.starts[last] - self.starts[first]), int(self.starts[first]))
        at = self.starts[first:last + 1] - self.starts[first]
        ids = np.concatenate([unpack_block(data[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())])
        return ids[start - first * BLOCK:end - first * BLOCK]

    def documents(self) -> Iterator[list[tuple[int | None, int, np.ndarray]]]:
        """Lists of (document id, start in the file, ids), about ``READ_IDS`` ids each."""
        begins = np.r_[0, self.ends[:-1]]
        at = 0
        while at < len(self.docs):
            to = max(at + 1, int(np.searchsorted(self.ends, begins[at] + READ_IDS, "right")))
            ids, base = self.ids(int(begins[at]), int(self.ends[to - 1])), begins[at]
            yield [(None if k < self.unnamed else int(self.docs[k]), int(begins[k]), ids[begins[k] - base:self.ends[k] - base])
                   for k in range(at, to)]
            at = to


def write_token_files(docs: DataFrame, end: int, tokenizer_dir: str | None = None, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode documents (id, text), end each with the id ``end``, and write them to files
    in ascending order of id.

    Returns the list of files (path, part, number, n_docs, n_ids, start), ``start`` being
    the ids in all files before.  Only listed files count: a repeated task writes new
    ones, and what a lost task left is on no list.  A NULL or empty text is the end mark
    alone; NULL ids come first, rows with the same id next to each other; an empty table
    gives no files.  The files lie under the session's shared checkpoint folder, which
    pyarrow must be able to open.
    """
    folder = work_path(docs.sparkSession, "text", f"token-files-{uuid.uuid4().hex}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, file = None, TaskContext.get().partitionId(), 0, None

        def closed() -> pa.RecordBatch:
            file.close()
            return pa.RecordBatch.from_pylist([{"path": path, "part": part, "number": number, "n_docs": len(file.docs),
                                                "n_ids": file.written}], schema=listed)

        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_dir)
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                if file is None:
                    path = f"{folder}/{part:06d}-{number:06d}-{uuid.uuid4().hex}.tok"
                    file = TokenWriter(path)
                file.add(doc, encoder.encode(text.as_py(), end))
                if file.written + file.held >= file_ids:
                    yield closed()
                    file, number = None, number + 1
        if file is not None:
            yield closed()

    listed = pa.schema([("path", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("n_docs", pa.int64()),
                        ("n_ids", pa.int64())])
    ordered = bound_batches(docs).select("id", "text").repartitionByRange("id").sortWithinPartitions("id")
    files = stored(ordered.mapInArrow(write, "path string, part int, number int, n_docs long, n_ids long"), "token-file-list")
    # Totals of the parts first: a row per part, not per file, in the one ordered window.
    def running(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = files.groupBy("part").agg(F.sum("n_ids").alias("all")).select(
        "part", running("all", Window.orderBy("part")).alias("earlier"))
    return files.join(parts, "part").select(
        "path", "part", "number", "n_docs", "n_ids",
        (F.col("earlier") + running("n_ids", Window.partitionBy("part").orderBy("number"))).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents (id, start, n_ids, ids) of listed files; ``ids`` as little-endian
    unsigned 32-bit numbers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                for docs in TokenReader(path).documents():
                    names, places, ids = zip(*docs)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.int64()), pa.array([start + place for place in places], pa.int64()),
                         pa.array([len(own) for own in ids], pa.int64()), pa.array([own.tobytes() for own in ids], pa.binary())],
                        ["id", "start", "n_ids", "ids"])

    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(read, "id long, start long, n_ids long, ids binary")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, each ended by id 2, and report what the files
    hold: place, length and checksum of every document."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return read_token_files(write_token_files(docs, end=2)).select(
        F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
