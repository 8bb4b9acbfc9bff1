"""Merkle manifest of a dataset: one digest that fixes every row, and for each row the proof that leads to it.

The rows of a group (a source, say) are the leaves of a tree in which every `FANOUT` neighbours have one parent, the
digest of their digests.  The roots of all groups are the leaves of one more tree, whose root stands for the dataset.

A proof holds the siblings met on the way from a leaf to that root.  Walking the way level by level would need a join
for each level, so nodes keep a pointer to an ancestor and the siblings up to there, and tables of such pointers are
joined with themselves: every join doubles the distance.  Only parents of leaves carry pointers, a sixteenth of the
rows; the leaves under each of them add their own siblings at the end.  An ancestor that very many nodes point to
stands high in a tree, where few nodes are, so Spark broadcasts that side when it sees its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.storage import stored

FANOUT = 16
_PROOF = "array<struct<before string, after string>>"


def row_digest(*columns: Column | str) -> Column:
    """Lower-case hex SHA-256 of some columns: each is `-` if null, else its length in UTF-8 bytes, `:` and its value."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof give: equal to the manifest's root only if the row is what it was."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """Digest of all siblings in a proof, from the leaf's to the root's, left to right."""
    steps = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(steps, ""), 256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their place in their tree, from 0, and the size of the tree; a large tree is sorted by many tasks."""
    ranged = stored(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(tree).alias("size"), (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return ranged.withColumn("place", place).join(parts, ["tree", "part"]).withColumn("at", F.col("earlier") + F.col("place")).drop("part", "earlier", "place")


def _runs(nodes: DataFrame, level: int, *members: str) -> DataFrame:
    """Neighbours grouped under their parent: its place, the number of parents in the tree, and the sorted members."""
    parent = F.floor(F.col("at") / FANOUT)
    return nodes.groupBy("tree", parent.alias("up")).agg(
        F.ceil(F.first("size") / FANOUT).alias("parents"), F.first("size").alias("size"), F.max("height").alias("height"),
        F.array_sort(F.collect_list(F.struct("at", *members))).alias("members")) \
        .withColumn("node", F.concat_ws("/", F.lit(level), F.col("up").cast("string"), "tree")).withColumnRenamed("up", "at")


def _siblings(digests: Column, i: Column) -> Column:
    """The step from member i of a run to its parent: the digests before and after it."""
    return F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                    F.array_join(F.slice(digests, i + 2, F.lit(FANOUT)), "").alias("after"))


def _climbed(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Pointers from every node of some trees to its parent, the roots of the trees, and the levels climbed.

    Nodes have tree, at, size (of their level), node (a name), digest and height (longest way down to a run of leaves).
    """
    columns = ("tree", "at", "size", "node", "digest", "height")
    nodes = stored(nodes.select(*columns))
    pointers, roots, first = [], [nodes.where("size = 1")], level
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        runs = stored(_runs(nodes.where("size > 1"), level, "node", "digest", F.col("height").alias("below")))
        digests = F.col("members.digest")
        steps = F.transform("members", lambda m, i: F.struct(m["node"].alias("node"), m["below"].alias("height"), F.array(_siblings(digests, i)).alias("path")))
        pointers.append(runs.select(F.col("node").alias("ancestor"), F.inline(steps)))
        parents = runs.select("tree", "at", F.col("parents").alias("size"), "node", F.sha2(F.array_join(digests, ""), 256).alias("digest"),
                              (F.col("height") + 1).alias("height"))
        nodes = parents.select(*columns)
        roots.append(nodes.where("size = 1"))
        largest, level = -(-largest // FANOUT), level + 1
    return pointers, reduce(DataFrame.union, roots), level - first


def _jumped(pointers: DataFrame, depth: int) -> DataFrame:
    """Pointers of the lowest nodes, each followed to the root: joins that double the distance."""
    reach = 1
    while reach < depth:
        pointers = stored(pointers)
        further = pointers.where(F.col("height") >= reach).select(
            F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("path").alias("more"), F.col("subroot").alias("above"))
        longer = pointers.where("ancestor is not null").join(further, "ancestor").select(
            "node", "height", F.col("next").alias("ancestor"), F.concat("path", "more").alias("path"), F.coalesce("subroot", "above").alias("subroot"))
        pointers = pointers.where("ancestor is null").select(*longer.columns).union(longer)
        reach *= 2
    return pointers.where("height = 0")


def manifest(rows: DataFrame, *, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """The rows with `subroot` (of their group), `root` (of the dataset) and `proof`, the siblings from leaf to root.

    `leaf` holds each row's digest, as `row_digest` makes it.  Within a group, leaves stand by `order`, then by digest,
    so rows that repeat an id have a fixed place too; null ids come first.  Groups stand in byte order, the null group
    first.  A group of one row has its leaf as its subroot.  Input columns named like the three new ones are replaced.
    An empty table gives an empty manifest.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = stored(rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("key"),
                                F.col(leaf).alias("digest"), F.struct(*kept).alias("row")))
    placed = _placed(leaves, "key", "digest").withColumn("height", F.lit(0))
    runs = stored(_runs(placed, 1, "digest", "row"))
    digests = F.col("members.digest")
    lowest = runs.select("tree", "at", F.col("parents").alias("size"), "node", "height",
                         F.when(F.col("size") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"))
    inner, subroots, levels = _climbed(lowest, 2)
    outer, roots, more = _climbed(_placed(subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("key"), "node", "digest", "height"), "key"), 1)
    top = roots.select("node", "digest").first() or ("", "")
    known = [frame.select("node", "ancestor", "height", "path", F.lit(None).cast("string").alias("subroot")) for frame in inner]
    known += [frame.select("node", "ancestor", "height", "path", F.lit(None).cast("string").alias("subroot")) for frame in outer]
    if not known:  # one run of leaves holds everything
        found = runs.select("*", F.array().cast(_PROOF).alias("path"), F.lit(None).cast("string").alias("subroot"))
    else:
        ends = subroots.select("node", F.col("digest").alias("end"))
        pointers = reduce(DataFrame.union, known).join(ends, "node", "left").select(
            "node", F.when(F.col("ancestor") != top[0], F.col("ancestor")).alias("ancestor"), "height", "path", F.col("end").alias("subroot"))
        found = runs.join(_jumped(pointers, levels + more).select("node", "path", "subroot"), "node", "left")
    path = F.coalesce("path", F.array().cast(_PROOF))
    members = F.transform("members", lambda m, i: F.struct(
        m["row"].alias("row"), F.when(F.col("size") == 1, path).otherwise(F.concat(F.array(_siblings(digests, i)), path)).alias("proof")))
    return found.select(F.coalesce("subroot", F.lit(top[1])).alias("subroot"), F.inline(members)) \
        .select("row.*", "subroot", F.lit(top[1]).alias("root"), "proof")


def delivery_report(documents: DataFrame, *, delivered: str = "delivered") -> DataFrame:
    """Per document: its leaf, the roots above it, a digest of its proof, and whether the text that was delivered verifies.

    The manifest is made from `text`; `delivered` is the text that a recipient got.  Folding the recipient's leaf with the
    manifest's proof gives the root where the two are equal, and only there.
    """
    fields = ("doc_id", "source", "lang", "n_chars")
    leaves = documents.select("doc_id", "source", row_digest(*fields, "text").alias("leaf"), row_digest(*fields, delivered).alias("copy"))
    return manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"), folded("copy", "proof").alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
