"""A Merkle manifest of a dataset: one digest names all of its records, and a short proof
per record shows that it belongs to them, unchanged.

Records are the leaves.  Those of a source make a tree of their own, whose top is the
source's digest; the sources' digests make the tree above.  A node is the SHA-256 of up
to 16 digests below it.

Proofs come from pointer jumping.  Every node starts with a pointer to its parent and the
digests of its siblings.  A self-join then gives each node the pointer of the node that
it points to and appends that one's siblings, which doubles the distance; after a
logarithmic number of joins all pointers have reached the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from scorelake.llm.common import join_ids, stored

FAN = 16


def record_digest(*fields: Column) -> Column:
    """SHA-256, in lower-case hex, of a record's fields in turn: ``-`` for NULL, else the
    length in UTF-8 bytes, a colon and the value."""
    return F.sha2(F.concat(*[F.when(f.isNull(), "-").otherwise(F.concat_ws(":", F.octet_length(f.cast("string")), f.cast("string")))
                             for f in fields]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _in_turn(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, from 0, of each row in its group's order, and ``width``, the size of
    the group.  Sorted in ranges, so that a large group is spread over tasks; what is
    counted through is one row per range and group."""
    rows = stored(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                  .withColumn("row", F.monotonically_increasing_id())
                  .withColumn("part", F.shiftright("row", 33)), "ordered")
    parts = rows.groupBy(*group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy(*group)
    earlier = F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(*group, "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(own).alias("width"))
    return (join_ids(rows, stored(parts, "parts"), [*group, "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _families(nodes: DataFrame, digest: str, *kept: str) -> DataFrame:
    """Put every ``FAN`` consecutive nodes of a tree together: (tree, place, width,
    children, digest); a tree of a single node keeps that node's digest."""
    family = nodes.groupBy("tree", F.floor(F.col("place") / FAN).alias("up")).agg(
        F.max("width").alias("below"), F.sort_array(F.collect_list(F.struct("place", digest, *kept))).alias("children"))
    whole = F.sha2(F.array_join(F.col(f"children.{digest}"), ""), 256)
    return family.select("tree", F.col("up").alias("place"), F.ceil(F.col("below") / FAN).alias("width"), "below", "children",
                         F.when(F.col("below") > 1, whole).otherwise(F.col(f"children.{digest}")[0]).alias("digest"))


def _siblings(digest: str) -> Column:
    """Of the exploded ``child`` among ``children``: the digests left and right of it."""
    def side(chosen) -> Column:
        return F.array_join(F.transform(F.filter("children", chosen), lambda c: c[digest]), "")
    return F.struct(side(lambda c: c["place"] < F.col("child.place")).alias("left"),
                    side(lambda c: c["place"] > F.col("child.place")).alias("right"))


def _name(tree: Column, level: int, place: Column, width: Column, above: int) -> Column:
    """A node's name; the top of a source's tree is a leaf of the tree ``above``."""
    own = F.concat_ws("/", tree, F.lit(level), place)
    return F.when((width > 1) | (tree == above), own).otherwise(F.concat_ws("/", F.lit(above), F.lit(0), tree))


ABOVE = -1


def _climb(nodes: DataFrame, level: int, base: int, widest: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Build the levels over ``nodes`` (tree, place, width, digest) at ``level``: links
    from every node to its parent, the trees' tops, and the number of the last level."""
    links, tops = [], nodes.where("width = 1")
    while widest > 1:
        family = stored(_families(nodes.where("width > 1"), "digest"), "level")
        links.append(family.select("*", F.explode("children").alias("child")).select(
            _name(F.col("tree"), level, F.col("child.place"), F.col("below"), ABOVE).alias("node"),
            _name(F.col("tree"), level + 1, F.col("place"), F.col("width"), ABOVE).alias("up"),
            F.lit(base + level).alias("height"), F.array(_siblings("digest")).alias("path")))
        nodes = family.select("tree", "place", "width", "digest")
        tops = tops.union(nodes.where("width = 1"))
        level, widest = level + 1, -(-widest // FAN)
    return links, tops, level


def prove(records: DataFrame) -> DataFrame:
    """Build the manifest of ``records`` (source, id, leaf, further columns).

    Returns them with ``subroot``, the digest of the source, ``root``, that of the
    dataset, and ``path``, an array of the digests left and right of the record's
    ancestors: ``folded(leaf, path)`` gives the root back.  Further columns are carried
    along.  The order is that of the sources (NULL first, then by their UTF-8 bytes) and of
    the ids in each (NULL first); equal ids follow their digests.  A source's only record is
    its subroot, and the only source's subroot is the root.  An empty table gives no rows.
    """
    others = [c for c in records.columns if c not in ("source", "id", "leaf")]
    records = records.select(F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("source"),
                             "id", "leaf", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    # Stored first, as sorting in ranges reads its input twice.
    records = _in_turn(stored(records, "leaves"), ["named", "source"], ["id", "leaf"])
    trees = records.where("place = 0").select("named", "source", "width", F.lit(0).alias("all"))
    trees = stored(_in_turn(trees.withColumnRenamed("width", "records"), ["all"], ["named", "source"]).select(
        "named", "source", "records", F.col("place").alias("tree"), F.col("width").alias("trees")), "sources")
    size = trees.agg(F.max("records"), F.max("trees")).first()
    if size[0] is None:
        return _with_paths(records.withColumns({"subroot": F.lit(""), "root": F.lit(""), "path": F.array(
            F.struct(F.lit("").alias("left"), F.lit("").alias("right")))}), others)
    runs = stored(_families(join_ids(records, trees.select("named", "source", "tree"), ["named", "source"]),
                            "leaf", "named", "source", "id", "others"), "runs")

    links, tops, height = _climb(runs.select("tree", "place", "width", "digest"), 1, 0, -(-size[0] // FAN))
    tops = stored(tops.select("tree", F.col("digest").alias("subroot")), "subroots")
    above, last, level = _climb(tops.select(F.lit(ABOVE).cast("long").alias("tree"), F.col("tree").alias("place"),
                                            F.lit(size[1]).alias("width"), F.col("subroot").alias("digest")), 0, height, size[1])
    paths = _to_the_root(links + above, height + level)

    runs = runs.withColumn("node", _name(F.col("tree"), 1, F.col("place"), F.col("width"), ABOVE))
    if paths is not None:
        runs = runs.join(paths, "node", "left")
    else:
        runs = runs.withColumn("path", F.lit(None).cast("array<struct<left:string,right:string>>"))
    own = F.when(F.col("below") > 1, F.array(_siblings("leaf"))).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
    members = join_ids(runs, tops, "tree").select("*", F.explode("children").alias("child"))
    return _with_paths(members.select(
        "child.*", "subroot", F.lit(last.first()["digest"]).alias("root"),
        F.concat(own, F.coalesce("path", F.array().cast("array<struct<left:string,right:string>>"))).alias("path")), others)


def _with_paths(rows: DataFrame, others: list[str]) -> DataFrame:
    return rows.select(F.when(F.col("named"), F.col("source")).alias("source"), "id", "leaf",
                       *[F.col("others")[c].alias(c) for c in others], "subroot", "root", "path")


def _to_the_root(links: list[DataFrame], height: int) -> DataFrame | None:
    """(node, path) with the siblings on the whole way to the root, for links (node, up,
    height, path) to the parents."""
    if not links:
        return None
    now = links[0]
    for more in links[1:]:
        now = now.union(more)
    now, distance = stored(now, "pointers"), 1
    while distance < height:
        # Nothing lower than this is pointed to any more, so the joined side soon is small.
        far = now.where(F.col("height") > distance).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"))
        now = stored(now.join(far, "up", "left").select(
            "node", F.coalesce("next", "up").alias("up"), "height",
            F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path")), "pointers")
        distance *= 2
    return now.select("node", "path")
