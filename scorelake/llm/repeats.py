"""Remove long passages that occur more than once, by a family of suffix arrays.

A suffix array is a table of suffixes in sorted order, so that equal beginnings are
neighbours.  Each batch of documents gets its own; two of equal size are merged into
one of twice the size, and the merging scan finds what they share.  So the index has
few levels, and an entry is rewritten a logarithmic number of times.

Only suffixes at chosen places are kept: in every window of ``LENGTH`` bytes the place
whose next ``SEED`` bytes have the smallest fingerprint.  Equal windows choose the same
place, so none of their matches is lost, with one entry for some fifty bytes.  The
order is that of the fingerprints, which puts equal beginnings together as well as the
alphabet does and is shorter to compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorelake.llm.common import bound_batches, discard, join_ids, mix, prefix_sums, read_table, span_hashes, stored, text_runs

LENGTH, SEED = 200, 110
# Windows handled at once; their places take this many bits.
PLACE_BITS = 22
TOGETHER = 250_000

# same: another entry covers the same bytes; spare: an entry kept in order stands for it.
ENTRY = "id long, start int, count int, seed long, whole long, same boolean, spare boolean"
MARKED = ENTRY + ", alike boolean"


def chosen_suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows of a run of texts that choose the same place: (text, first
    window's start in it, number of windows, fingerprint of the seed, and of all bytes
    that the windows cover)."""
    places = np.uint64((1 << PLACE_BITS) - 1)
    sums = prefix_sums(data)
    found = []
    for at in range(0, max(0, len(data) - LENGTH + 1), 1 << (PLACE_BITS - 1)):
        end = min(len(data), at + (1 << (PLACE_BITS - 1)) + LENGTH - 1)
        place = np.arange(at, end - SEED + 1)
        seeds = span_hashes(sums, place, place + SEED)
        least = (seeds & ~places) | (place - at).astype(np.uint64)
        reach, wanted = 1, LENGTH - SEED + 1
        while reach < wanted:  # least of ``reach`` places from each one on
            step = min(reach, wanted - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        start = np.arange(at, at + len(least))
        text = np.searchsorted(offsets, start, "right") - 1
        inside = start + LENGTH <= offsets[text + 1]
        start, text, chosen = start[inside], text[inside], (least[inside] & places).astype(np.int64)
        if len(start):
            first = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])])
            last = np.r_[first[1:], len(start)] - 1
            found.append((text[first], start[first] - offsets[text[first]], last - first + 1, seeds[chosen[first]],
                          span_hashes(sums, start[first], start[last] + LENGTH)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 5


def _rows(ids: np.ndarray, start, count, seed, whole) -> pa.RecordBatch:
    """Entries as rows; those that cover the same bytes find each other here already."""
    key = mix(seed) + whole
    order = np.argsort(key, kind="stable")
    again = key[order][1:] == key[order][:-1]
    same, spare = np.zeros((2, len(key)), bool)
    spare[order[1:]] = again
    same[order] = np.r_[False, again] | np.r_[again, False]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(seed.view(np.int64)),
         pa.array(whole.view(np.int64)), pa.array(same), pa.array(spare)],
        ["id", "start", "count", "seed", "whole", "same", "spare"])


def _gathered(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Entries as rows, at least ``TOGETHER`` at once while there are so many."""
    held: list[tuple] = []
    for columns in found:
        if len(columns[0]):
            held.append(columns)
        if sum(len(c[0]) for c in held) >= TOGETHER:
            yield _rows(*map(np.concatenate, zip(*held)))
            held = []
    if held:
        yield _rows(*map(np.concatenate, zip(*held)))


def suffixes(docs: DataFrame) -> DataFrame:
    """Entries for documents (id, text)."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            yield from _gathered((ids[at + text], *rest) for at, data, offsets in text_runs(batch.column("text"))
                                 for text, *rest in [chosen_suffixes(data, offsets)])
    return bound_batches(docs).select("id", "text").mapInArrow(take, ENTRY)


def in_order(entries: DataFrame) -> DataFrame:
    """Sort entries and compare neighbours: sets ``same`` and ``spare``, and ``alike``
    where a neighbour has the seed but covers other bytes.

    Spare entries are settled.  They come along spread evenly, outside the order, so
    that a passage in very many documents does not meet in one task."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        before = (False, False)  # how the held entry compares with the one before it
        for batch in batches:
            batch = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if not len(batch):
                continue
            seed, whole = batch.column("seed").to_numpy(), batch.column("whole").to_numpy()
            placed = ~batch.column("spare").to_numpy(zero_copy_only=False)
            near, equal = (seed[1:] == seed[:-1]) & placed[:-1] & placed[1:], whole[1:] == whole[:-1]
            same, other = np.r_[before[0], near & equal], np.r_[before[1], near & ~equal]
            yield marked(batch.slice(0, len(batch) - 1), same[:-1], same[:-1] | same[1:], other[:-1] | other[1:])
            held, before = batch.slice(len(batch) - 1), (bool(same[-1]), bool(other[-1]))
        if held is not None:
            yield marked(held, np.array(before[:1]), np.array(before[:1]), np.array(before[1:]))

    def marked(batch: pa.RecordBatch, after: np.ndarray, same: np.ndarray, alike: np.ndarray) -> pa.RecordBatch:
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns["same"] = pc.or_(columns["same"], pa.array(same))
        columns["spare"] = pc.or_(columns["spare"], pa.array(after))
        return pa.RecordBatch.from_pydict(columns | {"alike": pa.array(alike)})

    return (entries.repartition(F.when(F.col("spare"), F.xxhash64("id", "start")).otherwise(F.col("seed")))
            .sortWithinPartitions("spare", "seed", "whole").mapInArrow(scan, MARKED))


def merged(one: DataFrame, other: DataFrame) -> DataFrame:
    """Two suffix arrays as one, which takes their place."""
    both = stored(in_order(one.union(other).drop("alike")), "suffixes")
    discard(one)
    discard(other)
    return both


class SuffixArrays:
    """The levels of the index: level k holds up to 2**k batches."""

    def __init__(self) -> None:
        self.levels: list[DataFrame | None] = []

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents (id, text); ids must be new."""
        array, level = stored(in_order(suffixes(docs)), "suffixes"), 0
        while level < len(self.levels) and self.levels[level] is not None:
            array = merged(self.levels[level], array)
            self.levels[level] = None
            level += 1
        self.levels += [None] * (level + 1 - len(self.levels))
        self.levels[level] = array

    def array(self) -> DataFrame:
        """One array of all that is indexed."""
        left = [level for level in self.levels if level is not None]
        while len(left) > 1:
            left[:2] = [merged(*left[:2])]
        return left[0]


def repeated_spans(docs: DataFrame, index: SuffixArrays) -> DataFrame:
    """(id, spans): the maximal byte spans [start, end) of indexed documents that
    windows with a second occurrence cover.

    Entries that cover the same bytes settle all their windows at once.  Where only
    the seed is shared, as at the ends of a passage, each window is compared."""
    array = index.array()
    unsure = stored(array.where("alike").groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("runs")), "unsure")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each(doc: int, runs: pa.Array, text: str) -> tuple:
            data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            sums = prefix_sums(data)
            first, count = runs.field("start").to_numpy(), runs.field("count").to_numpy().astype(np.int64)
            start = np.unique(np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum()))
            half = start + LENGTH // 2
            return (np.full(len(start), doc), start, np.ones(len(start)), span_hashes(sums, start, half),
                    span_hashes(sums, half, start + LENGTH))

        for batch in batches:
            yield from _gathered(each(doc, runs.values, text.as_py()) for doc, runs, text in
                                 zip(batch.column("id").to_pylist(), batch.column("runs"), batch.column("text")))

    single = in_order(join_ids(docs, unsure, "id").select("id", "runs", "text").mapInArrow(windows, ENTRY))
    marks = array.where("same").union(single.where("same")).groupBy("id").agg(
        F.collect_list(F.struct("start", "count")).alias("runs"))

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = []
            for runs in batch.column("runs"):
                start, count = runs.values.field("start").to_numpy(), runs.values.field("count").to_numpy()
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate((start + count + LENGTH - 1)[order])
                new = np.r_[True, start[1:] > end[:-1]]
                spans.append([{"start": a, "end": b} for a, b in
                              zip(start[new].tolist(), end[np.r_[new[1:], True]].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], ["id", "spans"])

    return stored(marks.mapInArrow(join_up, "id long, spans array<struct<start:int,end:int>>"), "spans")


def remove_repeats(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Documents (id, text) with the bytes that are left as ``kept`` and the removed
    ``spans``.

    A byte goes if some string of ``LENGTH`` bytes over it also starts elsewhere, in the
    same document or another, first occurrence included.  Matches never cross
    documents.  NULL counts as an empty text; ids must be unique and not NULL.
    ``batches`` says in how many parts the documents enter the index; the result is the
    same for any number.
    """
    index = SuffixArrays()
    for k in range(batches):
        index.add(docs.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == k) if batches > 1 else docs)
    spans = repeated_spans(docs, index)

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            kept = []
            for text, own in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data, at, parts = (text.as_py() or "").encode("utf-8", "surrogatepass"), 0, []
                for span in own or ():
                    parts.append(data[at:span["start"]])
                    at = span["end"]
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), batch.column("spans")],
                                             ["id", "kept", "spans"])

    return join_ids(docs.select("id", "text"), spans, "id", "left").mapInArrow(
        cut, "id long, kept binary, spans array<struct<start:int,end:int>>")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages: sizes, number of
    removed spans and a digest."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    removed = F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0).cast("long"))
    return remove_repeats(docs).select(
        F.col("id").alias("doc_id"), (F.length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
