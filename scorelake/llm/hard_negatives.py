"""Hard negatives for training embeddings: rows of another label that score nearly as high
with an anchor as rows of its own label do.

A threshold join finds them.  It looks for all rows whose inner product with an anchor
reaches a threshold.  An inverted index holds, for each dimension, the rows that have a
say in it: the last dimensions of a row are left out where the norms of what is left out
can't make up a fair share of the threshold.  Partial scores over the index plus the norms
of the rest bound a score from above; what stays below the threshold is dropped, and the
rest is completed exactly.  Thresholds start high and fall, for those anchors alone that
still lack rows.

Anchors and rows meet in blocks, so every task does a bounded piece of the work and sends
on the best few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from scorelake.llm.common import bound_batches, read_table, stored

LEAST, MOST = -(1 << 63), (1 << 63) - 1
# Dimensions added up at once.
STEP = 8
# Share of the threshold that left-out dimensions may make up.
LEFT_OUT = 0.25
# Anchors compared at once with a block of rows.
TOGETHER = 256
# Thresholds for positives in hundredths of the anchor's own score; None: any score.
POSITIVE_SHARES = (50, 25, None)

BLOCK = "n int, width int, kind string, ids binary, labels binary, numbers binary"
WANTED = "places binary, lows binary, highs binary"


def whole_numbers(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(vector: Column, label: Column) -> Column:
    """A label, and a vector of finite components."""
    return label.isNotNull() & vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def blocks(rows: DataFrame) -> DataFrame:
    """Rows (id, label, vector) as matrices of a few megabytes; shorter vectors end in
    zeros.  With columns ``place``, ``low`` and ``high`` these come along."""
    extra = {"place": "places", "low": "lows", "high": "highs"} if "low" in rows.columns else {}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            matrix = np.zeros((len(batch), max(1, sizes.max())))
            matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
            kind = "<f4" if np.abs(matrix).max() < 1 << 24 else "<f8"
            yield pa.RecordBatch.from_pylist([
                {"n": len(batch), "width": matrix.shape[1], "kind": kind, "numbers": matrix.astype(kind).tobytes()}
                | {to: batch.column(name).to_numpy().astype("<i8").tobytes()
                   for name, to in ({"id": "ids", "label": "labels"} | extra).items()}], schema=schema)

    names = ["n", "width", "kind", "ids", "labels", "numbers", *extra.values()]
    kinds = [pa.int32(), pa.int32(), pa.string()] + [pa.binary()] * (len(names) - 3)
    schema = pa.schema(list(zip(names, kinds)))
    return bound_batches(rows).mapInArrow(pack, ", ".join([BLOCK, *[WANTED] * bool(extra)]))


def _norms_from(matrix: np.ndarray) -> np.ndarray:
    """Column j: each row's norm over its dimensions from j on."""
    squares = np.cumsum(matrix[:, ::-1].astype(float) ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.c_[squares, np.zeros(len(matrix))])


class Index:
    """An inverted index of a block of rows for scores of at least ``threshold`` with
    anchors whose norms from each dimension on stay within ``reach``."""

    def __init__(self, rows: np.ndarray, reach: np.ndarray, threshold: float):
        norms = _norms_from(rows)
        covered = norms * reach <= LEFT_OUT * max(threshold, 0)
        held = -(-covered.argmax(axis=1) // STEP) * STEP  # the dimensions before are in the index
        self.order = np.argsort(-held, kind="stable")
        self.rows, self.held, norms = rows[self.order], held[self.order], norms[self.order]
        self.rest = norms[np.arange(len(rows)), np.minimum(self.held, rows.shape[1])]

    def reaching(self, anchors: np.ndarray, norms: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """All (anchor, row, score) with a score of at least the anchor's ``least``."""
        width = self.rows.shape[1]
        scores = np.zeros((len(anchors), len(self.rows)), self.rows.dtype)
        for at in range(0, width, STEP):
            listed = int(np.searchsorted(-self.held, -at, "left"))  # rows sorted by what is held: the list is a slice
            scores[:, :listed] += anchors[:, at:at + STEP] @ self.rows[:listed, at:at + STEP].T
        found = []
        for held in np.unique(self.held):
            a, b = np.searchsorted(-self.held, [-held, -held + 1], "left")
            end = min(int(held), width)
            bound = scores[:, a:b] + (norms[:, end:end + 1] * 1.000001 + 0.001) * self.rest[a:b]
            who, which = np.nonzero(bound >= least[:, None])
            score = scores[who, which + a]
            if end < width:
                for at in range(0, len(who), 1 << 18):
                    part = slice(at, at + (1 << 18))
                    score[part] += np.einsum("ij,ij->i", anchors[who[part], end:], self.rows[which[part] + a, end:])
            found.append((who, self.order[which + a], score))
        who, which, score = map(np.concatenate, zip(*found))
        enough = score >= least[who]
        return who[enough], which[enough], score[enough]


def _exact_scores(anchors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """All scores of numbers too large for floating point, as whole numbers; those beyond
    a long count as the largest or smallest one."""
    whole = np.frompyfunc(int, 1, 1)
    scores = np.clip(whole(anchors) @ whole(rows).T, LEAST, MOST).astype(np.int64)
    who, which = np.indices(scores.shape).reshape(2, -1)
    return who, which, scores.ravel()


def _matrix(row: dict, width: int) -> np.ndarray:
    own = np.frombuffer(row["numbers"], row["kind"]).reshape(row["n"], row["width"])
    return np.pad(own, ((0, 0), (0, width - row["width"])))


def _best(row: dict, same_label: bool, most: int) -> Iterator[np.ndarray]:
    """For one block of anchors and one of rows: (anchor's id, place, id, score) of the
    best ``most`` rows in each wanted range of scores."""
    width = max(row["width"], row["a_width"])
    anchors, rows = _matrix({k[2:]: v for k, v in row.items() if k[:2] == "a_"}, width), _matrix(row, width)
    numbers = {k: np.frombuffer(row[k], "<i8") for k in ("ids", "labels", "a_ids", "a_labels", "a_places", "a_lows", "a_highs")}
    ids, labels = numbers["ids"], numbers["labels"]
    names, first, copies = np.unique(numbers["a_ids"], return_index=True, return_counts=True)
    by_name = np.argsort(numbers["a_ids"], kind="stable")
    starts = np.cumsum(copies) - copies
    anchors, own_labels = anchors[first], numbers["a_labels"][first]
    least = np.minimum.reduceat(numbers["a_lows"][by_name], starts)

    heavy = np.argsort(-(rows.astype(float) ** 2).sum(axis=0), kind="stable")
    anchors, rows = anchors[:, heavy], rows[:, heavy]
    norms = _norms_from(anchors)
    # No partial sum exceeds the product of the norms, so below these bounds all of them are exact.
    largest = norms[:, 0].max() * _norms_from(rows)[:, 0].max()
    exact = largest >= 1 << 52
    if not exact:
        kind = np.float32 if largest < 1 << 23 else np.float64
        anchors, rows = anchors.astype(kind), rows.astype(kind)
        index = Index(rows, norms.max(axis=0), float(least.min()))
    for at in range(0, len(names), TOGETHER):
        some = slice(at, at + TOGETHER)
        who, which, score = _exact_scores(anchors[some], rows) if exact else index.reaching(
            anchors[some], norms[some], least[some].astype(float))
        who, score = who + at, score.astype(np.int64)
        fits = ((labels[which] == own_labels[who]) == same_label) & (ids[which] != names[who])
        who, which, score = who[fits], which[fits], score[fits]
        for copy in range(int(copies[some].max())):
            has = copy < copies[who]
            wanted = by_name[np.where(has, starts[who] + copy, 0)]
            has &= (numbers["a_lows"][wanted] <= score) & (score <= numbers["a_highs"][wanted])
            w, x, s, place = who[has], which[has], score[has], numbers["a_places"][wanted[has]]
            order = np.lexsort((ids[x], ~s, w))
            w, x, s, place = w[order], x[order], s[order], place[order]
            rank = np.arange(len(w)) - np.searchsorted(w, w, "left")
            keep = rank < most
            yield np.array([names[w[keep]], place[keep], ids[x[keep]], s[keep]])


def threshold_join(rows: DataFrame, wanted: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The best ``most`` rows for each of the ``wanted`` ranges.

    ``rows`` are blocks; ``wanted`` has (id, label, vector, place, low, high): an anchor
    and a range of scores, several told apart by ``place``.  Returns (anchor, place, rank,
    id, score), higher scores first and smaller ids among equals; an anchor never finds
    itself."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                for found in _best(batch.slice(k, 1).to_pylist()[0], same_label, most):
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["anchor", "place", "id", "score"])

    anchors = stored(blocks(wanted.repartition("id").sortWithinPartitions("id")), "anchors")
    found = rows.crossJoin(anchors.toDF(*[f"a_{c}" for c in anchors.columns])).mapInArrow(
        search, "anchor long, place long, id long, score long")
    best = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "anchor", "place", "rank", "id", "score")


def _filled(found: DataFrame, most: int) -> DataFrame:
    return found.where(F.col("rank") == most).select(F.col("anchor").alias("id"), "place")


def _share(score: Column, hundredths: int) -> Column:
    """The least whole number that is this share of a score or more."""
    return F.ceil(score.cast("decimal(20,0)") * hundredths / 100).cast("long")


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        lowest: int = 80, scale: int = 256) -> DataFrame:
    """Find hard negatives in ``vectors`` (id, label, vector) for the ``anchors`` (id).

    A score is the inner product of two vectors whose components were multiplied by
    ``scale`` and rounded down.  An anchor's positives are its best ``positives`` rows of the
    same label, and each gets the best ``negatives`` rows of another label that score no
    higher than it does and at least ``lowest`` hundredths of that.  Returns (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score).

    Rows without a label, without a vector or with a component that is NULL or not finite
    take no part, as anchors neither.  Equal scores follow the ids, which must be unique.
    Where there are fewer rows than asked for, all are returned; an anchor without any, and
    an empty table, give none.  Vectors of unequal length end in zeros.
    """
    vectors = vectors.where(usable(F.col("vector"), F.col("label"))).select(
        "id", F.col("label").cast("long").alias("label"), whole_numbers(F.col("vector"), scale).alias("vector"))
    rows = stored(blocks(vectors), "vectors")
    anchors = stored(vectors.join(anchors.select("id"), "id", "left_semi"), "anchor-vectors")

    own_score = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    wanted = anchors.withColumns({"place": F.lit(0), "high": F.lit(MOST)})
    near = None
    for share in POSITIVE_SHARES:
        low = F.lit(LEAST) if share is None else F.least(own_score * share / 100, F.lit(2.0 ** 62)).cast("long")
        found = stored(threshold_join(rows, wanted.withColumn("low", low), True, positives), "positives")
        full = _filled(found, positives)
        done = found if share is None else found.join(full.select(F.col("id").alias("anchor")), "anchor", "left_semi")
        near = done if near is None else near.union(done)
        wanted = wanted.join(full, "id", "left_anti")
        if share is not None and wanted.isEmpty():
            break
    near = stored(near.select(F.col("anchor").alias("id"), F.col("rank").cast("long").alias("place"),
                              F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "near")

    wanted = anchors.join(near.where("positive_score >= 0"), "id").withColumnRenamed("positive_score", "high")
    hard = None
    for share in (min(100, (lowest + 100) // 2), lowest):
        found = stored(threshold_join(rows, wanted.withColumn("low", _share(F.col("high"), share)), False, negatives), "negatives")
        full = _filled(found, negatives)
        done = found if share == lowest else found.join(full.withColumnRenamed("id", "anchor"), ["anchor", "place"], "left_semi")
        hard = done if hard is None else hard.union(done)
        wanted = wanted.join(full, ["id", "place"], "left_anti")
        if share == lowest or wanted.isEmpty():
            break
    return hard.select(F.col("anchor").alias("anchor_id"), "place", "rank", F.col("id").alias("negative_id"),
                       F.col("score").alias("negative_score")).join(
        near.withColumnRenamed("id", "anchor_id"), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
