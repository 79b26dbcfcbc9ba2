"""A hash tree over a dataset: one root, and for every row the siblings that lead to it.

Rows are leaves in the order of their ids, one tree per source; the sources'
roots are the leaves of a last tree. Tasks build the lower levels of aligned
blocks of rows. Above those, blocks exchange digests level by level: in each round
a block meets one member of every neighbouring subtree and hashes their parent
itself. All blocks of a subtree thus know its root, and the path to the
top is complete when the last round ends; nothing is sent down again.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockyard.session import write_and_read

FANOUT = 16
#: Levels of the tree below a block's root: a block has 4096 rows.
BLOCK_LEVELS = 3


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it; null is ``-``."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _ranked(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each row with its ``place`` within its source, and the sources in order with their sizes.

    Rows are sorted by range, so that a source of any size is spread over tasks.
    Only one number per task and source is added up.
    """
    order = [F.col("source").asc_nulls_first(), F.col("id").asc_nulls_first(), "leaf", "claim"]
    rows = write_and_read(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("at", F.monotonically_increasing_id()), "merkle")
    part = F.shiftright("at", 33)
    runs = rows.groupBy("source", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sources = (runs.groupBy("source").agg(F.sum("n").alias("size"))
               .withColumn("tree", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_first())) - 1))
    runs = write_and_read(runs.withColumn("before", before).alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
                          .select(F.col("r.source").alias("run_source"), "part", "first", "before", "size", "tree"), "merkle")
    placed = rows.join(runs, F.col("source").eqNullSafe(F.col("run_source")) & (part == F.col("part"))).select(
        "id", "leaf", "claim", "tree", "size", (F.col("at") - F.col("first") + F.col("before")).alias("place"))
    return placed, runs.select("tree", "size").distinct()


def parents(digests: list[str]) -> list[str]:
    """The digest of every ``FANOUT`` consecutive digests."""
    return [sha256("".join(digests[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(digests), FANOUT)]


def _levels(leaves: list[str], size: int, most: int) -> list[list[str]]:
    """The levels of one block's subtree, leaves first. ``size`` is that of its whole tree."""
    levels = [leaves]
    while len(levels) <= most and size > FANOUT ** (len(levels) - 1):
        levels.append(parents(levels[-1]))
    return levels


def _block_roots(most: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        top = _levels(rows.column("leaf").to_pylist(), rows.column("size")[0].as_py(), most)[-1]
        return pa.table({"tree": rows.column("tree").slice(0, 1), "block": rows.column("block").slice(0, 1), "digest": top})

    return run


def _exchange(blocks: DataFrame) -> DataFrame:
    """One round: every block learns its siblings' digests and hashes their parent.

    ``group`` is the subtree a block belongs to, ``parent`` the one above, ``rank``
    the block's place among the ``members`` of its subtree and ``widest`` the most
    members that a subtree under that parent has. Blocks of equal rank meet. A
    subtree with fewer members also sends them to the ranks it lacks.
    """
    lane = F.explode(F.sequence(F.col("rank"), F.col("widest") - 1, F.col("members")))
    sent = blocks.select("parent", lane.alias("lane"), "group", "digest", "rank", "tree", "block", "path")
    home = F.when(F.col("lane") == F.col("rank"), F.struct("tree", "block", "path", "group"))
    met = sent.groupBy("parent", "lane").agg(F.array_sort(F.collect_list(F.struct("group", "digest"))).alias("all"), F.collect_list(home).alias("homes"))

    def joined(side) -> Column:
        return F.concat_ws("", F.transform(F.filter("all", lambda x: side(x["group"])), lambda x: x["digest"]))

    own = F.col("home.group")
    step = F.struct(joined(lambda g: g < own).alias("left"), joined(lambda g: g > own).alias("right"))
    return (met.withColumn("home", F.explode("homes"))
            .select("home.tree", "home.block", F.sha2(F.concat_ws("", "all.digest").cast("binary"), 256).alias("digest"),
                    F.concat("home.path", F.array(step)).alias("path")))


def _paths(blocks: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Every block with its source's ``subroot``, the ``root`` and the ``path`` of siblings between them and itself."""
    width = FANOUT ** most
    sources = write_and_read(sources.withColumn("blocks", F.ceil(F.col("size") / width)), "merkle")
    largest, trees = sources.agg(F.coalesce(F.max("blocks"), F.lit(0)), F.count(F.lit(1))).first()
    step = "array<struct<left:string,right:string>>"
    state = blocks.withColumn("path", F.array().cast(step))
    span = 1
    while span < largest:
        counted = state.join(sources.select("tree", "blocks"), "tree")
        group = F.floor(F.col("block") / span)
        own = F.least(F.lit(span), F.col("blocks") - group * span)
        ranked = counted.filter(F.col("blocks") > span).select(
            F.struct("tree", F.floor(F.col("block") / (span * FANOUT)).alias("n")).alias("parent"), group.alias("group"),
            (F.col("block") % span).alias("rank"), own.alias("members"),
            F.when(group % FANOUT == 0, own).otherwise(F.lit(span)).alias("widest"), "tree", "block", "digest", "path")
        done = counted.filter(F.col("blocks") <= span).select("tree", "block", "digest", "path")
        state = write_and_read(_exchange(ranked).unionByName(done), "merkle")
        span *= FANOUT
    state = state.withColumn("subroot", F.col("digest"))
    subroots = state.select("tree", "block", "subroot")
    span = 1
    while span < trees:
        group = F.floor(F.col("tree") / span)
        within = Window.partitionBy("group").orderBy("tree").rowsBetween(Window.unboundedPreceding, -1)
        groups = (sources.withColumn("group", group).withColumn("before", F.coalesce(F.sum("blocks").over(within), F.lit(0)))
                  .withColumn("members", F.sum("blocks").over(Window.partitionBy("group")))
                  .withColumn("parent", F.floor(F.col("group") / FANOUT)).withColumn("widest", F.max("members").over(Window.partitionBy("parent"))))
        ranked = state.join(groups.select("tree", "group", "before", "members", "parent", "widest"), "tree").withColumn("rank", F.col("before") + F.col("block"))
        state = write_and_read(_exchange(ranked), "merkle")
        span *= FANOUT
    return state.withColumnRenamed("digest", "root").drop("subroot").join(subroots, ["tree", "block"])


def _row_proofs(most: int):
    """Complete the paths of a block's rows, and fold every claim up to the root."""

    def run(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows, top = rows.sort_by("place"), upper.to_pylist()[0]
        levels = _levels(rows.column("leaf").to_pylist(), rows.column("size")[0].as_py(), most)
        above = "".join(s["left"] + s["right"] for s in top["path"])
        proofs, folded = [], []
        for at, digest in enumerate(rows.column("claim").to_pylist()):
            seen = []
            for level in levels[:-1]:
                first = at - at % FANOUT
                left, right = "".join(level[first:at]), "".join(level[at + 1:first + FANOUT])
                seen += (left, right)
                digest = sha256((left + digest + right).encode()).hexdigest()
                at //= FANOUT
            for s in top["path"]:
                digest = sha256((s["left"] + digest + s["right"]).encode()).hexdigest()
            proofs.append(sha256(("".join(seen) + above).encode()).hexdigest())
            folded.append(digest)
        n = rows.num_rows
        return pa.table({"id": rows.column("id"), "leaf": rows.column("leaf"), "subroot": [top["subroot"]] * n, "root": [top["root"]] * n,
                         "proof_sha256": proofs, "folded_root": folded})

    return run


def dataset_manifest(docs: DataFrame, columns: list[str], doc_id: str = "doc_id", source: str = "source",
                     claim: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The hash tree over the ``columns`` of all rows, one row per document.

    Returns ``doc_id``; ``leaf``, the row's digest; ``subroot`` of its source and
    the ``root`` of the dataset; ``proof_sha256``, a digest of the siblings on the way up;
    ``folded_root``, the root that follows from ``claim`` and those siblings; and
    ``verified``, whether that is the true root. ``claim`` is the digest (see
    :func:`row_digest`) of the row as someone else holds it; without it the row
    itself is checked. ``block_levels`` is the number of levels that one task builds alone.

    Null ids and sources come first. Rows that repeat an id are leaves of their own, in
    the order of their digests. An empty table gives an empty result.
    """
    leaf = row_digest(columns)
    rows, sources = _ranked(docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), leaf.alias("leaf"),
                                        (leaf if claim is None else claim).alias("claim")))
    id_type = rows.schema["id"].dataType.simpleString()
    rows = rows.withColumn("block", F.floor(F.col("place") / FANOUT ** block_levels))
    roots = write_and_read(rows.select("tree", "block", "place", "size", "leaf").groupBy("tree", "block")
                           .applyInArrow(_block_roots(block_levels), "tree int, block bigint, digest string"), "merkle")
    paths = _paths(roots, sources, block_levels)
    proved = rows.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(
        _row_proofs(block_levels),
        f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", doc_id)
