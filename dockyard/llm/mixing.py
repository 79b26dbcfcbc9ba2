"""Mix the sources of a corpus to target weights, by words.

Which documents a source gives is decided by a hash of the document id: those
below a threshold are taken. Histograms of words by hash bucket find the
threshold: a first one over all documents, then finer ones over the one bucket
where the budget runs out. Nothing is sorted, and a larger budget always takes
what a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.session import write_and_read

WORD = "[^\\x20\\x09-\\x0D]+"
#: Bits of the hash that each histogram resolves.
STEP_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``, one row per source.

    Sources in code point order, null last, get ``weights`` in turn. Together
    the targets make ``share`` of all words. None exceeds ``limit`` times its
    source's size: what is above goes to the others by weight. The list of
    sources is ranked in one task; it has one row per source.
    """
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighted = (ranked.withColumn("_weight", F.element_at(cycle, (F.col("_rank") - 1) % len(weights) + 1))
                .withColumn("_most", F.col("source_size") * F.lit(float(limit))))
    # The sources that fill up first come first; each is full if its part of what
    # those before it left over would exceed its limit.
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), "_rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    unit = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
            / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    open_unit = F.when(F.col("_unit") * F.col("_weight") < F.col("_most"), F.col("_unit"))
    return (weighted.withColumn("_unit", unit)
            .withColumn("_level", F.first(open_unit, ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("target", F.coalesce(F.least("_most", F.col("_level") * F.col("_weight")), F.col("_most")))
            .select("source", "source_size", "target"))


def _threshold(rows: DataFrame, budgets: DataFrame, level: int) -> DataFrame:
    """The bucket in which each source's remaining budget runs out, and what is left for it."""
    bucket = F.shiftrightunsigned("mark", 64 - STEP_BITS * (level + 1)).bitwiseAND(F.lit((1 << STEP_BITS) - 1))
    counts = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    reached = (counts.withColumn("upto", so_far).alias("c")
               .join(budgets.select("source", "prefix", "budget").alias("b"), F.col("c.source").eqNullSafe(F.col("b.source")))
               .filter(F.col("upto") > F.col("budget")))
    first = F.min(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("words")).alias("left"), "words"))
    return (reached.groupBy(F.col("c.source").alias("source"), "prefix").agg(first.alias("f"))
            .select("source", (F.col("prefix") * (1 << STEP_BITS) + F.col("f.bucket")).alias("prefix"),
                    F.col("f.left").alias("budget"), F.col("f.words").alias("words")))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, limit: float = 2.0, levels: int = 3,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes.

    Returns ``doc_id``, ``size`` (words of the text), ``source_size``,
    ``target`` (words that the mix wants from the source) and ``taken``. A
    source whose target exceeds its size is repeated: all its documents are
    taken once, and those below the threshold once more. ``levels`` histograms
    of 4096 buckets each narrow the threshold down. Columns of ``docs`` named in
    ``keep`` follow; they are read from it again, without a shuffle if the list of
    sources is small enough to be broadcast.

    Null and empty texts have size 0. Documents without a source form a source
    of their own, the last. Rows that repeat an id are taken or left together.
    Every run takes the same documents. An empty table gives an empty result.
    """
    measured = [F.col(doc_id).alias("id"), F.col(source).alias("source"),
                F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("bigint").alias("size"),
                F.xxhash64(F.lit("mix"), F.col(doc_id)).alias("mark")]
    rows = write_and_read(docs.select(*measured), "mixing")
    sources = write_and_read(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, limit)
                             .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)),
                             "mixing")
    cut = sources.select("source", F.lit(0).cast("bigint").alias("prefix"),
                         (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"))
    inside = rows
    for level in range(levels):
        if level:
            at = F.shiftrightunsigned("mark", 64 - STEP_BITS * level)
            inside = rows.alias("r").join(cut.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))
                                          & (at == F.col("t.prefix"))).select("r.*")
        cut = write_and_read(_threshold(inside, cut, level), "mixing")
    # The last bucket is taken if that brings the source nearer to its target.
    ends = cut.select(F.col("source").alias("_source"),
                      (F.col("prefix") + (F.col("budget") * 2 > F.col("words")).cast("bigint")).alias("_end"))
    limits = (sources.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left")
              .select(F.col("source").alias("_source"), "source_size", "target", "rounds", F.coalesce("_end", F.lit(0)).alias("_end")))
    again = (F.shiftrightunsigned("mark", 64 - STEP_BITS * levels) < F.col("_end")).cast("bigint")
    kept = [F.col(c).alias(f"_kept_{i}") for i, c in enumerate(keep)]
    taken = rows
    if keep:
        # Spark knows the size of a written table before it plans the join, so it
        # moves the short list of sources and not the documents.
        taken, limits = docs.select(*measured, *kept), write_and_read(limits, "mixing")
    return (taken.join(limits, F.col("source").eqNullSafe(F.col("_source")))
            .select(F.col("id").alias(doc_id), "size", "source_size", "target",
                    (F.col("size") * (F.col("rounds") + again)).cast("bigint").alias("taken"),
                    *[F.col(f"_kept_{i}").alias(c) for i, c in enumerate(keep)]))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a 3:1:2 mix of the sources takes from each document."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
