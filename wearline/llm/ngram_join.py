"""N-gram Jaccard join: documents whose shingle sets overlap enough, by a blocked sparse matrix product.

1.  Each text becomes its set of word shingles.  Texts of equal sets are one row of the incidence matrix.
2.  The similarity bounds in how many shingles linked rows can differ, so each row has keys, most of them standing for
    several shingles, of which its partners hold some too (see `shingles`).  Rows meet on the rarest of these.  What
    they connect is a block.
3.  Each block is cut into tiles of rows, larger blocks by set size first, and pairs of tiles that may hold linked
    sizes are multiplied as sparse document-by-shingle matrices.  Pairs whose overlap counts lie below the bound that
    their sizes set are dropped.  A tile pair gives the links per row and the smallest row of its group, never all pairs.
4.  The groups join into components.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.components import components
from wearline.llm.marks import marked
from wearline.llm.shingles import Similarity, meeting_keys, shingle_sets
from wearline.llm.storage import stored
from wearline.llm.words import mix, word_tables

#: Most rows, and shingles, of a tile; rows multiplied at once.
TILE_ROWS, TILE_SHINGLES, STRIP_ROWS = 1024, 1 << 20, 256
#: Bits of a key that are left out.  The rest tells keys apart well enough, and what chance brings together is not linked.
KEY_CUT = 24
#: A shingle's column counts as dense if it adds to more than one pair of rows in so many.
DENSE_SHARE = 256


def _ragged(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _set_columns(width: int, similarity: Similarity):
    @F.arrow_udf("n long, high long, low long, meets array<struct<common int, keys array<long>>>")
    def columns(texts: pa.Array) -> pa.Array:
        sizes, high, low, groups, of_row = [], [], [], [], [0]
        for _, table in word_tables(texts, lower=True):
            for shingles in shingle_sets(table, width):
                sizes.append(len(shingles))
                high.append(np.bitwise_xor.reduce(mix(shingles, 5)))
                low.append(np.add.reduce(mix(shingles, 6)))
                groups += [(common, keys >> np.uint64(KEY_CUT)) for common, keys in meeting_keys(shingles, similarity)]
                of_row.append(len(groups))
        ids = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (high, low)]
        keys = pa.StructArray.from_arrays([pa.array([x for x, _ in groups], pa.int32()), _ragged([x for _, x in groups])], ["common", "keys"])
        meets = pa.ListArray.from_arrays(pa.array(of_row, pa.int32()), keys)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *ids, meets], ["n", "high", "low", "meets"])
    return columns


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right: a product of sparse matrices.

    A shingle adds one to every pair of rows that hold it.  The few that very many rows hold would add to nearly all
    pairs, so their columns are multiplied as dense ones.
    """
    sizes = [np.array([len(x) for x in sets], np.int64) for sets in (left, right)]
    columns, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
    column = [column[: len(rows[0])], column[len(rows[0]) :]]
    counts = [np.bincount(c, minlength=len(columns)) for c in column]
    common = np.zeros((len(left), len(right)), np.int64)
    frequent = np.flatnonzero(counts[0] * counts[1] * DENSE_SHARE > common.size)
    for first in range(0, len(frequent), 4096):
        place = np.full(len(columns), -1)
        part = frequent[first : first + 4096]
        place[part] = np.arange(len(part))
        dense = [np.zeros((len(n), len(part)), np.float32) for n in sizes]
        for matrix, r, c in zip(dense, rows, column):
            there = place[c] >= 0
            matrix[r[there], place[c[there]]] = 1
        common += (dense[0] @ dense[1].T).astype(np.int64)
    counts[1][frequent] = 0
    order = np.argsort(column[1], kind="stable")
    order = order[counts[1][column[1][order]] > 0]
    start = np.cumsum(counts[1]) - counts[1]
    n = counts[1][column[0]]
    partner = order[np.repeat(start[column[0]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    pairs = np.repeat(rows[0], n) * len(right) + rows[1][partner]
    return common + np.bincount(pairs, minlength=common.size).reshape(common.shape)


def linked_groups(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The group of each of n rows, where links (x, y) hold groups together, without a look at each link."""
    root = np.arange(n)
    while len(x := x[differ := root[x] != root[y]]):
        y = y[differ]
        ways = np.unique(np.append(root[x], root[y]), return_index=True)[1] % len(x)  # one way out of every group
        for k in ways.tolist():
            a, b = root[x[k]], root[y[k]]
            if a != b:
                root[root == max(a, b)] = min(a, b)
    return root


def _strips(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[i : i + STRIP_ROWS] for i in range(0, len(rows), STRIP_ROWS)]


def tile_links(rows: pd.DataFrame, similarity: Similarity) -> pd.DataFrame:
    """Multiply one pair of tiles (columns tile, first, second, id, n, copies, shingles): links per row (a = b), and the smallest id of its group."""
    rows = rows.sort_values(["n", "id"]).drop_duplicates("id").reset_index(drop=True)
    same = bool((rows["first"] == rows["second"]).all())
    left = np.flatnonzero(rows["tile"] == rows["first"])
    right = left if same else np.flatnonzero(rows["tile"] == rows["second"])
    sizes, copies = rows["n"].to_numpy(), rows["copies"].to_numpy()
    sets = rows["shingles"].tolist()
    found = [(np.zeros(0, np.int64),) * 2]
    for i, a in enumerate(_strips(left)):
        for b in _strips(right)[i if same else 0 :]:
            if similarity.largest_partner(int(sizes[a[-1]])) < sizes[b[0]] or similarity.largest_partner(int(sizes[b[-1]])) < sizes[a[0]]:
                continue
            x, y = np.nonzero(similarity.links(overlaps([sets[k] for k in a], [sets[k] for k in b]), sizes[a][:, None], sizes[b][None, :]))
            found.append((a[x], b[y]))
    x, y = (np.concatenate(k) for k in zip(*found))
    if same:
        x, y = x[x < y], y[x < y]
    links = np.bincount(x, copies[y], len(rows)) + np.bincount(y, copies[x], len(rows))
    ids, found = rows["id"].to_numpy(), np.flatnonzero(links)
    smallest = np.full(len(rows), np.iinfo(np.int64).max)
    group = linked_groups(len(rows), x, y)
    np.minimum.at(smallest, group, ids)
    return pd.DataFrame({"a": np.append(ids[found], ids[found]), "b": np.append(ids[found], smallest[group[found]]),
                         "links": np.append(links[found], np.zeros(len(found)))}).astype("int64")


def jaccard_components(documents: DataFrame, *, doc: str = "doc_id", text: str = "text", width: int = 3,
                       similarity: Similarity = Similarity()) -> DataFrame:
    """Per document: id, n_shingles, component_id (smallest id reachable by links) and n_links.

    Words are lower-cased in A-Z and split at ASCII white space; a text of fewer than `width` words is one shingle
    of all its words.  Texts without words, null ones included, link with nothing.  Ids are integers; repeated rows
    count as copies of each other in n_links.  Where one id has several texts, the smallest set stands for the id.
    """
    texts = documents.select(F.col(doc).cast("long").alias("id"), F.col(text).alias("words"))
    sets = stored(texts.select("id", _set_columns(width, similarity)("words").alias("s")).select("id", "s.*"))
    # equal sets: one row each, and one that stands for all
    classes = sets.where("n > 0").groupBy("high", "low", "n").agg(F.min("id").alias("head"), F.count("*").alias("copies"))
    heads = stored(classes)
    members = sets.select("id", "high", "low", "n").join(heads, ["high", "low", "n"], "left") \
        .select("id", "n", F.coalesce("head", "id").alias("head"), F.coalesce("copies", F.lit(1)).alias("copies"))
    single = heads.groupBy(F.col("head").alias("id")).agg(F.min(F.struct("n", "high", "low")).alias("s"), F.count("*").alias("sets"))
    replaced = stored(members.where("id != head").select("id").union(single.where("sets > 1").select("id")))
    edges = stored(_block_links(texts, _meeting_blocks(sets, single.select("id", "s.*"), replaced), heads, width, similarity))
    grown = components(edges.select("a", "b"))
    links = edges.groupBy("a").agg(F.sum("links").alias("links"))
    return members.join(grown, members["head"] == grown["node"], "left").join(links, members["head"] == links["a"], "left").select(
        F.col("id").alias(doc), F.col("n").alias("n_shingles"), F.coalesce("component", "head").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def _meeting_blocks(sets: DataFrame, single: DataFrame, replaced: DataFrame) -> DataFrame:
    """Rows that may be linked, as blocks: node and component.  Ids in `replaced` have sets that are not in `single`.

    Linked rows surely have some keys in common.  So each row may leave out all but one of that many, those that most
    rows hold, and still meets its partners on one of the rest.
    """
    rows = marked(sets.where("n > 0 and id is not null"), "id", replaced)
    rows = rows.where("not marked").select("id", "meets").union(rows.where("marked").join(single, ["id", "n", "high", "low"], "left_semi").select("id", "meets"))
    keys = rows.select("id", F.inline("meets")).select("id", "common", F.explode("keys").alias("key"))
    same_key = Window.partitionBy("key")
    shared = keys.select("*", F.count("*").over(same_key).alias("rows"), F.min("id").over(same_key).alias("b"), F.max("id").over(same_key).alias("c")).where("b < c")
    frequent_first = Window.partitionBy("id", "common").orderBy(F.desc("rows"), "key")
    rare = stored(shared.withColumn("place", F.row_number().over(frequent_first)).where(F.col("place") >= F.col("common")).select("id", "key"))
    meeting = rare.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("c")).where("b < c").select("key", "b")
    return stored(components(rare.join(meeting, "key").select(F.col("id").alias("a"), "b").distinct()))


def _tiled(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Rows (component, node, n and others) with their tile, and the range of tiles that may hold their partners: least to end - 1."""
    tiles = F.greatest(F.ceil(F.count("*") / TILE_ROWS), F.ceil(F.sum("n") / TILE_SHINGLES)).alias("tiles")
    # sizes of linked rows lie in one band or in two that adjoin; a block of one tile needs no bands
    step = max(math.log(similarity.whole / similarity.part), 1e-6) * (1 + 1e-9)
    rows = rows.join(rows.groupBy("component").agg(tiles), "component") \
        .withColumn("band", F.when(F.col("tiles") > 1, F.floor(F.log("n") / step)).otherwise(0).cast("int")).drop("tiles")
    bands = Window.partitionBy("component").orderBy("band")
    before = lambda band: F.coalesce(F.sum("tiles").over(bands.rangeBetween(Window.unboundedPreceding, band)), F.lit(0))
    numbered = rows.groupBy("component", "band").agg(tiles).select("component", "band", "tiles", before(-1).alias("start"), before(-2).alias("least"), before(1).alias("end"))
    return rows.join(numbered, ["component", "band"]).withColumn("tile", F.col("start") + F.pmod(F.xxhash64("node"), "tiles"))


def _block_links(texts: DataFrame, blocks: DataFrame, heads: DataFrame, width: int, similarity: Similarity) -> DataFrame:
    """Links within blocks: per row of a tile pair their number (a = b), and an edge (a, b) to the smallest row of its group."""
    rows = _tiled(blocks.join(heads.select(F.col("head").alias("node"), "copies", "n"), "node"), similarity)

    def multiply(group: pd.DataFrame) -> pd.DataFrame:
        # texts take less room than their sets on the way here
        sets = [x for _, table in word_tables(pa.array(group.pop("words"), pa.string()), lower=True) for x in shingle_sets(table, width)]
        group = group.assign(shingles=sets, n=[len(x) for x in sets])
        return tile_links(group[group["n"] > 0], similarity)

    texts = marked(texts, "id", blocks.select("node")).where("marked")
    pairs = texts.join(rows, texts["id"] == rows["node"]).drop("id").withColumn("other", F.explode(F.sequence("least", F.col("end") - 1))).select(
        "component", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"), "tile", F.col("node").alias("id"), "n", "copies", "words")
    # the rows are few but their products take time, so tasks are not merged by size
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(tasks, "component", "first", "second").groupBy("component", "first", "second").applyInPandas(multiply, "a long, b long, links long")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that overlap in at least 90 % of their three-word shingles."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"))


def without_near_copies(documents: DataFrame, *, doc: str = "doc_id", text: str = "text", width: int = 5,
                        similarity: Similarity = Similarity(80, 100)) -> DataFrame:
    """One document of each component, that of the smallest id; all columns as they were.

    Of rows that repeat an id one stays.  Rows without an id all stay, as nothing tells which of them to keep.
    """
    named = documents.where(F.col(doc).isNotNull())
    groups = stored(jaccard_components(named, doc=doc, text=text, width=width, similarity=similarity)
                    .groupBy(doc).agg(F.count("*").alias("rows"), F.max(F.col(doc) == F.col("component_id")).alias("kept")))
    named = marked(named, doc, groups.where("rows > 1 or not kept").select(doc))  # all others stay as they are, without a shuffle
    one_each = named.where("marked").join(groups.where("kept").select(doc), doc, "left_semi").dropDuplicates([doc])
    return named.where("not marked").unionByName(one_each).drop("marked").unionByName(documents.where(F.col(doc).isNull()))
