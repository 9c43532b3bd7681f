"""Mixing sources to target weights without sorting the corpus.

Every document has a fixed 64-bit hash. A source's budget becomes a threshold on
that hash: its documents below the threshold are taken once more than the others.
Thresholds are nested, so a larger budget takes all that a smaller one takes.

The threshold comes from histograms: words are summed by source and hash bucket,
the bucket in which the budget runs out is found, and only that bucket is split
further. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import join_small, saved
from shelfcast.llm.text import count_words

#: Relative weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MAX_REPEATS = 3
#: Hash bits that each refinement adds.
BUCKET_BITS = 12
REFINEMENTS = 3
USED_BITS = BUCKET_BITS * REFINEMENTS


def _source_key(source: Column) -> Column:
    """The source as a join key that also holds nulls."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _place(*columns: str) -> Column:
    """A document's fixed place in its source: the leading bits of its hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - USED_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source: columns source, source_size in; target added.

    The targets share out the total size by weight. None exceeds ``max_repeats``
    times its source's size; the excess goes to the others by weight. Hence a
    target is the lesser of its limit and its weight times one common level.
    The table has one row per source, so its windows are small.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / F.sum(
        "weight"
    ).over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", max_repeats * F.col("source_size"))
        .withColumn("level", level)
        # The first source, in order of its limit per weight, that the level doesn't fill.
        .withColumn("common", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
        .select(
            "source", "source_size",
            F.least(F.col("limit"), F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).cast("double").alias("target"),
        )
    )


def hash_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``repeats`` of every document, and the ``threshold`` below which one more is taken.

    ``sized`` has source_key, place and size per document. At the boundary the
    nearer side of the budget is chosen, so a source misses its target by half of
    one document at most (equal rows share a place and count as one).
    """
    share = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    edge = saved(
        targets.select(
            _source_key(F.col("source")).alias("source_key"),
            F.floor(share).alias("repeats"),
            (F.col("target") - F.floor(share) * F.col("source_size")).alias("budget"),
            F.lit(0).cast("long").alias("threshold"),
        ),
        "mix-targets",
    )
    by_bucket = Window.partitionBy("source_key").orderBy("bucket")
    for step in range(1, REFINEMENTS + 1):
        rest = USED_BITS - BUCKET_BITS * step
        inside = join_small(sized, edge.select("source_key", "threshold"), ["source_key"])
        if step > 1:
            inside = inside.where(F.shiftright("place", rest + BUCKET_BITS) == F.col("threshold"))
        histogram = inside.groupBy("source_key", F.shiftright("place", rest).alias("bucket")).agg(F.sum("size").alias("size"))
        filled = (
            histogram.withColumn("upto", F.sum("size").over(by_bucket))
            .join(edge.select("source_key", "repeats", "budget"), "source_key", "right")
            .groupBy("source_key", "repeats", "budget")
            .agg(
                F.min(F.when(F.col("upto") > F.col("budget"), F.struct("bucket", "upto", "size"))).alias("at")
            )
        )
        below = F.coalesce(F.col("at.upto") - F.col("at.size"), F.lit(0))
        edge = saved(
            filled.select(
                "source_key",
                "repeats",
                (F.col("budget") - below).alias("budget"),
                # A budget is less than its source's size, so only sources without words have no boundary. Nothing of them is taken.
                F.coalesce("at.bucket", F.lit(0)).alias("threshold"),
                F.coalesce("at.size", F.lit(0)).alias("size"),
            ),
            "mix-edge",
        )
    return edge.select(
        "source_key",
        "repeats",
        (F.col("threshold") + (2 * F.col("budget") > F.col("size")).cast("long") * (F.col("size") > 0).cast("long")).alias("threshold"),
    )


def _plan(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Size and place of each document, sizes and targets per source, thresholds per source."""
    sized = saved(
        docs.select(
            "doc_id",
            "source",
            _source_key(F.col("source")).alias("source_key"),
            _place("doc_id", "text").alias("place"),
            count_words(F.col("text")).alias("size"),
        ),
        "mix-sizes",
    )
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-sources")
    return sized, targets, saved(hash_thresholds(sized, targets), "mix-thresholds")


def _copies(prefix: str = "") -> Column:
    """How often a document that carries its source's threshold is taken."""
    return F.col(f"{prefix}repeats") + (F.col(f"{prefix}place") < F.col(f"{prefix}threshold")).cast("long")


def mix_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: its size in words, its source's size and target, words taken.

    Null texts have size 0, sources without words have target 0, null sources form one source, and equal rows share
    one fate. An empty table gives an empty result. Reruns give the same mix.
    """
    sized, targets, thresholds = _plan(docs)
    per_source = saved(targets.withColumn("source_key", _source_key(F.col("source"))).drop("source").join(thresholds, "source_key"), "mix-plan")
    return join_small(sized, per_source, ["source_key"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it, with its own columns."""
    _, _, thresholds = _plan(docs)
    names = {"source_key": "__source_key", "repeats": "__repeats", "threshold": "__threshold"}
    keyed = docs.withColumns({"__source_key": _source_key(F.col("source")), "__place": _place("doc_id", "text")})
    return (
        join_small(keyed, thresholds.withColumnsRenamed(names), ["__source_key"])
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), _copies("__").cast("int"))))
        .select(*docs.columns)
    )
