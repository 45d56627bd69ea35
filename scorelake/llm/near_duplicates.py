"""Near-duplicate documents by circulant MinHash.

One random permutation scatters the shingles over a circle, a second one,
shifted round the circle by one place for each coordinate, orders them: the two
give every coordinate of a signature.  Signatures are cut into bands; texts that
share a band may be alike, and the exact similarity of their full shingle sets
decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorelake.llm.common import bound_batches, join_ids, mix, read_table, shingle_sets, stored, text_runs, word_hashes
from scorelake.llm.components import connected_components

CIRCLE_BITS = 20
# 48 bands of 6 coordinates miss a pair of similarity 0.8 once in 2 million.
BANDS, ROWS = 48, 6
# Shingles compared within one task; larger groups are cut into blocks.
BLOCK_SHINGLES = 2_000_000


def circle_order(coordinates: int) -> np.ndarray:
    """The second permutation, with its start repeated at the end, seen through
    windows: row p holds the ranks of place p under each of the shifts."""
    order = np.random.default_rng(11).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:coordinates]]), coordinates)


def signature(shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    """All coordinates of a non-empty set's signature."""
    places = (mix(shingles) >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    parts = [order[places[k:k + 1024]].min(axis=0) for k in range(0, len(places), 1024)]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        sets: list[np.ndarray] = []
        for _, data, offsets in text_runs(batch.column("text")):
            sets += shingle_sets(*word_hashes(data, offsets), words)
        yield batch, sets


def sketches(docs: DataFrame, words: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(id, n, fp1, fp2, bands) of documents (id, text): size and fingerprints of
    the shingle set, and a hash per band (none for an empty set)."""
    def sketch(batches):
        order = circle_order(bands * rows)
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch, sets in _sets(batches, words):
            keys = []
            for s in sets:
                if len(s):
                    part = signature(s, order).reshape(bands, rows).astype(np.uint64)
                    h = salt.copy()
                    for k in range(rows):
                        h = mix(h + part[:, k])
                    keys.append(h.view(np.int64))
                else:
                    keys.append(np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64()),
                pa.array([int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64()),
                pa.array(keys, pa.list_(pa.int64()))], ["id", "n", "fp1", "fp2", "bands"])
    return bound_batches(docs).mapInArrow(sketch, "id long, n long, fp1 long, fp2 long, bands array<long>")


def linked(ids: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Edges that connect all sets with |A and B| >= similarity * |A or B|, by a
    search that visits each set once: it is counted against the sets not reached
    yet, through an index from shingle to sets that shrinks as they are reached."""
    part = round(similarity * 100)
    sizes = np.array([len(s) for s in sets])
    open_ = np.ones(len(sets), bool)
    edges: list[tuple[int, int]] = []
    values = owners = np.empty(0, np.uint64)
    indexed = 0
    queue: list[int] = []
    for seed in range(len(sets)):
        if not open_[seed]:
            continue
        open_[seed] = False
        queue.append(seed)
        while queue:
            at = queue.pop()
            left = int(open_.sum())
            if not left:
                break
            if not indexed or left < 0.7 * indexed:
                rest = np.flatnonzero(open_)
                values = np.concatenate([sets[k] for k in rest])
                owners = np.repeat(rest, sizes[rest])
                order = np.argsort(values, kind="stable")
                values, owners, indexed = values[order], owners[order], left
            lo, hi = np.searchsorted(values, sets[at], "left"), np.searchsorted(values, sets[at], "right")
            n = hi - lo
            hits = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
            common = np.bincount(owners[hits], minlength=len(sets))
            found = np.flatnonzero(open_ & (100 * common >= part * (sizes + sizes[at] - common)) & (common > 0))
            open_[found] = False
            queue += found.tolist()
            edges += [(int(ids[k]), int(ids[at])) for k in found]
        queue.clear()
    return edges


def duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents (id, text) whose sets of ``words``-word shingles have a
    Jaccard similarity of at least ``similarity`` (hundredths), directly or
    through others.

    Returns (id, n_shingles, component_id, kept): the smallest id of the group,
    and whether the document is that one.  Words are split at ASCII white space
    and A-Z lower-cased; a text shorter than a shingle is one shingle; NULL,
    empty and blank texts have no shingles and stay alone.  Documents with equal
    sets count as one from the start, however many they are.  Texts that share a
    band with a common partner are compared exactly, in blocks where a group is
    large.  Ids must be unique and not NULL.
    """
    drawn = stored(sketches(docs, words), "sketches")
    key = ["n", "fp1", "fp2"]
    classes = stored(drawn.where("n > 0").groupBy(*key).agg(F.min("id").alias("id")), "classes")
    banded = stored(drawn.join(classes.select("id"), "id", "left_semi")
                    .select("id", "n", F.explode("bands").alias("band")), "bands")
    centres = banded.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    near = connected_components(
        banded.join(centres, "band").where("id <> b").select(F.col("id").alias("a"), "b").distinct())

    near = stored(near.join(classes.select("id", "n"), "id"), "candidates")
    blocks = near.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = join_ids(docs, near, "id").select("id", "component", "text")

    def full_sets(batches):
        for batch, sets in _sets(batches, words):
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("component"),
                                              pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["id", "component", "shingles"])

    sets = members.mapInArrow(full_sets, "id long, component long, shingles binary").join(blocks, "component")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def exact(group: pd.DataFrame) -> pd.DataFrame:
        found = linked(group["id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in group["shingles"]], similarity)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = (pairs.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
             .select("component", "low", "high", "id", "shingles")
             .groupBy("component", "low", "high").applyInPandas(exact, "a long, b long"))
    groups = connected_components(links)

    named = (classes.join(groups, "id", "left")
             .select(*key, F.coalesce("component", "id").alias("component_id")))
    return (drawn.join(named, key, "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return duplicate_groups(docs, words=2).withColumnRenamed("id", "doc_id")
