"""The Merkle manifest against a tree built by hand, and what proofs accept."""

import hashlib

import pytest
from pyspark.sql import functions as F

from scorelake.llm.manifest import folded, prove, record_digest, siblings_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """(top, each node's siblings on its way up)."""
    ways, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    ways[leaf] += [nodes[j] for j in run if j != k]
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [sha(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], ways


def by_hand(rows):
    sources = sorted({s for s, _, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted([r for r in rows if r[0] == source], key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees.append((own, *tree([r[2] for r in own])))
    root, above = tree([top for _, top, _ in trees])
    return sorted((str(s), str(i), leaf, top, root, sha(*way, *up))
                  for (own, top, ways), up in zip(trees, above) for (s, i, leaf), way in zip(own, ways))


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16}, {"a": 17}, {None: 1, "": 1}, {None: 3, "é": 300, "z": 1, "Z": 33, "": 2},
    {f"s{k}": 1 + k % 3 for k in range(40)}])
def test_equals_a_tree_by_hand(spark, sizes):
    rows = [(source, 7 * k % 1009, sha(str(source), str(k))) for source, n in sizes.items() for k in range(n)]
    rows += [(next(iter(sizes)), None, sha("no id")), (next(iter(sizes)), 0, sha("again"))] if len(sizes) == 5 else []
    proofs = prove(spark.createDataFrame(rows, "source string, id long, leaf string").repartition(3))
    got = proofs.select("*", siblings_digest(F.col("path")).alias("proof"), folded(F.col("leaf"), F.col("path")).alias("up")).collect()
    assert sorted((str(r.source), str(r.id), r.leaf, r.subroot, r.root, r.proof) for r in got) == by_hand(rows)
    assert all(r.up == r.root for r in got)


def test_changed_records_are_found(spark):
    rows = [(k, "s", t) for k, t in enumerate(["Text", "text", None, "", "-", "ünï"] * 20)]
    docs = spark.createDataFrame(rows, "id long, source string, text string")
    now = F.when(F.col("id") == 60, "changed").otherwise(F.col("text"))
    proofs = prove(docs.select("source", "id", record_digest(F.col("id"), F.col("text")).alias("leaf"),
                               record_digest(F.col("id"), now).alias("root")))  # a column of the caller's own
    assert proofs.columns.count("root") == 2
    renamed = proofs.toDF("source", "id", "leaf", "found", "subroot", "root", "path")
    bad = renamed.where(folded(F.col("found"), F.col("path")) != F.col("root")).collect()
    assert [r.id for r in bad] == [60]


def test_record_digest(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(record_digest(*map(F.col, "abcd"))).first()[0] == sha("2:12", "-", "2:é", "0:")


def test_no_records(spark):
    assert prove(spark.createDataFrame([], "source string, id long, leaf string, extra int")).collect() == []
