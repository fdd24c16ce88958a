"""Groups of near-duplicate texts: an exact n-gram Jaccard self-join with adaptive prefixes.

Two texts link when the Jaccard similarity of their sets of word shingles
reaches the threshold; groups are the connected components of these links.

1. Texts with equal sets are collapsed into one.
2. A text has no partner if more than ``1 - threshold`` of its shingles occur
   in no other text.  Counting this on a fixed part of the hash range removes
   most texts before any full set leaves its task.
3. The shingles of the remaining texts are ordered from rare to frequent.  A
   pair that links shares at least one shingle of both prefixes; prefixes
   longer by ``m - 1`` share at least ``m``, if a link takes that many common
   shingles at all.  Each text takes the ``m`` for which its estimated
   candidates are fewest.
4. Two texts are candidates if their prefixes share as many shingles as the
   less demanding of the two asks for.  Only prefixes are compared to find
   this, among texts brought together by a shared shingle.
5. Texts connected by candidates form families, which are verified on their
   full sets; a text without a candidate never sends its set anywhere.

Both comparisons run on pairs of bounded blocks.  Only one row per text and
pair of blocks leaves a task, so no list of pairs is ever produced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymesh.llm.words import shingle_sets, slices
from citymesh.operators.graph import connected_components
from citymesh.session import checkpoint
from citymesh.sources.tables import read_table

# Ids of this many bytes, written out as text, may be sent to every task; more are joined by a shuffle.
BROADCAST_BYTES = 64 << 20
# Multiples of shared prefix shingles among which each text chooses.
MATCHES = (1, 2, 4, 8)
# A block of a family holds about this many texts and shingles.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 18
# Shingles whose hash lies in the lowest three of eight parts are counted first.
COUNTED_PARTS = 3
BYTES_AT_ONCE = 2 << 20


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, words: int = 5
) -> DataFrame:
    """Per document its near-duplicate group: (id, n_shingles, component_id, n_links).

    Words are runs of non-white-space with A-Z lower-cased.  ``component_id`` is
    the smallest id reachable by links, ``n_links`` the number of other
    documents that a document links with, copies included.  A text with fewer
    than ``words`` words is one shingle.  A null, empty or blank text has no
    shingles, links with nothing and is its own component.  Repeated rows each
    get a row; an id borne by several texts ties their groups together, and a
    null id never names a component unless the whole group has none.  Columns
    other than the id and the text are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    members = checkpoint(_keys(docs, words).drop("counted"))
    texts = members.where("n > 0").groupBy("hi", "lo").agg(
        F.min("id").alias("first_id"), F.first("n").alias("n"), F.count(F.lit(1)).alias("copies")
    )
    texts = checkpoint(texts)
    open_texts = checkpoint(_with_shared_shingles(texts, _keys(docs, words), percent).where("first_id is not null"))
    sets = checkpoint(_full_sets(docs, open_texts, words))
    prefixes = checkpoint(_prefixes(sets, percent))
    linked = checkpoint(_links(sets, _families(prefixes), percent))
    groups = connected_components(linked.select("node").distinct(), linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = groups.join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node")
    texts = texts.join(found, texts["first_id"] == found["node"], "left").select(
        "hi", "lo", F.coalesce("label", "first_id").alias("label"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    out = members.join(texts, ["hi", "lo"], "left")
    return out.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("label", "id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """The documents without near duplicates: each group keeps the row with its smallest id.

    All columns are kept.  Different texts with the same id are documents of
    their own; of several rows with the same id and text one stays, chosen by
    no rule.  Rows with a null id stay.
    """
    key = docs[id_col]
    several = docs.where(key.isNotNull()).groupBy(key.alias("_id")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    if not several.isEmpty():
        key = F.when(key.isNotNull(), F.struct(key.alias("id"), F.xxhash64(docs[text_col]).alias("text")))
    groups = group_near_duplicates(docs.select(key.alias("_id"), docs[text_col].alias("_text")), "_id", "_text", percent)
    ids = checkpoint(groups.select("_id", (F.col("component_id") != F.col("_id")).alias("_copy")))
    copies = _small(ids.where("_copy").select("_id").distinct())
    repeated = ids.where("_id is not null").groupBy("_id").count().where("count > 1").select("_id")
    kept = docs.join(copies, key == copies["_id"], "left_anti")
    if repeated.isEmpty():
        return kept
    repeated = _small(repeated)
    again = key == repeated["_id"]
    return kept.join(repeated, again, "left_anti").union(
        kept.join(repeated, again, "left_semi").dropDuplicates([id_col, text_col])
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a 5-word shingle similarity of 0.75."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def _small(ids: DataFrame) -> DataFrame:
    """Broadcast a table of ids if its measured size is small; else Spark picks the join."""
    size = ids.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(ids) if size <= BROADCAST_BYTES else ids


def _batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for part in slices(batches, "text", BYTES_AT_ONCE):
        yield part["id"], shingle_sets(part["text"], words)


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _keys(docs: DataFrame, words: int) -> DataFrame:
    """(id, n, hi, lo, counted): the size and key of each text's set and its shingles in the counted hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _batches(batches, words):
            keys = np.array([xxhash.xxh3_128_intdigest(s.tobytes()) for s in sets], object)
            hi = np.array([k >> 64 for k in keys], np.uint64).view(np.int64)
            lo = np.array([k & (1 << 64) - 1 for k in keys], np.uint64).view(np.int64)
            counted = [s[: np.searchsorted(s, np.uint64(COUNTED_PARTS << 61))] for s in sets]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(hi), pa.array(lo), _lists(counted)], names)

    names = ["id", "n", "hi", "lo", "counted"]
    schema = T.StructType([docs.schema["id"], *_fields("n long, hi long, lo long, counted array<long>")])
    return docs.mapInArrow(run, schema)


def _fields(ddl: str) -> list[T.StructField]:
    return T.StructType.fromDDL(ddl).fields


def _with_shared_shingles(texts: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """The texts that may have a partner: at most ``100 - percent`` of their shingles are theirs alone."""
    shingles = keys.select("hi", F.explode("counted").alias("shingle"))
    alone = shingles.groupBy("shingle").agg(F.min("hi").alias("hi"), F.max("hi").alias("other")).where("hi = other")
    alone = alone.groupBy("hi").agg(F.count(F.lit(1)).alias("alone"))
    return texts.join(alone, "hi", "left").where(
        F.coalesce("alone", F.lit(0)) * 100 <= F.col("n") * (100 - percent)
    ).drop("alone")


def _full_sets(docs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """(node, copies, shingles) of the given texts, each read from its first document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _batches(batches, words):
            yield pa.RecordBatch.from_arrays([ids, _lists(sets)], ["id", "shingles"])

    ids = _small(texts.select(F.col("first_id").alias("id")).distinct())
    sets = docs.join(ids, "id", "left_semi").mapInArrow(run, T.StructType([docs.schema["id"], *_fields("shingles array<long>")]))
    copies = texts.groupBy("first_id").agg(F.sum("copies").alias("copies"))
    return sets.join(copies, sets["id"] == copies["first_id"]).select(F.col("id").alias("node"), "copies", "shingles")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(node, first, matches, prefix): the shared shingles of each text's shortest and chosen prefix.

    ``df - 1`` summed over a prefix and divided by ``m`` bounds the texts that
    share ``m`` of its shingles; this and the prefix length are its cost.
    """
    rows = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    shared = rows.join(counts, "shingle").groupBy("node").agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("shared")
    )
    # Shingles without a partner come first in the order, so they use up the start of the prefix.
    overlap = f"cast(ceil({percent} * n / 100) as int)"
    room = f"greatest(0, n - {overlap} - (n - size(shared)) + {{m}})"
    cost = "aggregate(slice(shared, 1, {room}), 0D, (a, x) -> a + x.df - 1) / {m} + {room}"
    # A linked text may share no more than the overlap, so no higher m is offered; array_min skips the nulls.
    costs = ", ".join(
        f"if({m} <= {overlap}, struct({cost.format(m=m, room=room.format(m=m))} as cost, {m} as matches, {room.format(m=m)} as length), null)"
        for m in MATCHES
    )
    return (
        shared.withColumn("chosen", F.expr(f"array_min(array({costs}))"))
        .select(
            "node",
            F.expr(f"slice(shared, 1, {room.format(m=1)}).shingle").alias("first"),
            "chosen.matches",
            F.expr("slice(shared, 1, chosen.length).shingle").alias("prefix"),
        )
        .where("size(first) > 0")
    )


def _families(prefixes: DataFrame) -> DataFrame:
    """(node, family): texts connected by pairs with enough common shingles in their chosen prefixes."""
    rows = prefixes.select("node", F.explode("first").alias("shingle"))
    least = rows.groupBy("shingle").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = rows.join(least, "shingle").select(F.col("node").alias("a"), F.col("least").alias("b"))
    met = checkpoint(_labelled(prefixes, edges))
    node = prefixes.schema["node"]
    schema = T.StructType([node, T.StructField("root", node.dataType)])
    texts = prefixes.drop("first").join(_small(met), "node")
    near = checkpoint(_in_block_pairs(texts, "prefix").applyInArrow(_match, schema))
    return checkpoint(_labelled(near, near.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def _labelled(texts: DataFrame, edges: DataFrame) -> DataFrame:
    return connected_components(texts.select("node").distinct(), edges).select("node", F.col("label").alias("family"))


def _links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """(node, root, links): per text and block pair, a linked text that stands for all it reaches there."""
    node = sets.schema["node"]
    schema = T.StructType([node, T.StructField("root", node.dataType), *_fields("links long")])
    texts = sets.join(_small(families), "node")
    return _in_block_pairs(texts, "shingles").applyInArrow(lambda table: _verify(table, percent), schema)


def _in_block_pairs(texts: DataFrame, items: str) -> GroupedData:
    """Every two texts of a family in one group at least; a group is bounded in texts and in their ``items``."""
    size = texts.groupBy("family").agg(
        F.count(F.lit(1)).alias("texts"),
        F.expr(f"cast(ceil(greatest(count(1) / {BLOCK_TEXTS}, sum(size({items})) / {BLOCK_SHINGLES})) as int)").alias("blocks"),
    )
    texts = texts.join(_small(checkpoint(size.where("texts > 1").drop("texts"))), "family")
    texts = texts.withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    pairs = texts.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    # Dealt by pair of blocks: a plan already dealt by family would keep a large family in one task.
    return pairs.drop("blocks", "other").repartition("family", "low", "high").groupBy("family", "low", "high")


def _arrays(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the row of each."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _common(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` rows have in common."""
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    several = counts[column] > 1
    column, rows = (np.cumsum(counts > 1) - 1)[column[several]], rows[several]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    out = np.zeros((n, n), np.float32)
    wide = max(256, (1 << 22) // max(n, 1))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        a, b = np.searchsorted(column, (at, at + wide))
        part = np.zeros((n, wide), np.float32)
        part[rows[a:b], column[a:b] - at] = 1
        out += part @ part.T
    return out


def _apart(table: pa.Table) -> np.ndarray:
    """Which two rows of a pair of blocks are compared here: in a pair of different blocks only those across them."""
    block = table["block"].to_numpy()
    if table["low"][0].as_py() != table["high"][0].as_py():
        return block[:, None] != block[None, :]
    return ~np.eye(len(block), dtype=bool)


def _with_roots(table: pa.Table, linked: np.ndarray) -> pa.Table:
    """(node, root) of the rows that ``linked`` connects; all rows that reach each other have the same root."""
    root, free = np.arange(len(linked)), linked.any(axis=1)
    some = np.flatnonzero(free)
    for start in some:
        edge = np.array([start]) if free[start] else np.empty(0, int)
        free[edge] = False
        while len(edge):
            root[edge] = start
            edge = np.flatnonzero(linked[edge].any(axis=0) & free)
            free[edge] = False
    return pa.table({"node": table["node"].take(pa.array(some)), "root": table["node"].take(pa.array(root[some]))})


def _match(table: pa.Table) -> pa.Table:
    """Connect the texts whose prefixes have enough shingles in common."""
    matches = table["matches"].to_numpy()
    common = _common(*_arrays(table["prefix"]), len(matches))
    return _with_roots(table, _apart(table) & (common >= np.minimum(matches[:, None], matches[None, :])))


def _verify(table: pa.Table, percent: int) -> pa.Table:
    """Connect the texts whose full sets are similar enough, and count each one's links."""
    values, rows = _arrays(table["shingles"])
    sizes = np.bincount(rows, minlength=table.num_rows)
    common = _common(values, rows, table.num_rows).astype(np.int64)
    linked = _apart(table) & (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
    links = (linked @ table["copies"].to_numpy())[linked.any(axis=1)]
    return _with_roots(table, linked).append_column("links", pa.array(links, pa.int64()))
