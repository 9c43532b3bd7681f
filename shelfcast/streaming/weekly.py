"""Weekly demand maintained from arriving invoice lines.

The demand table is additive. Each merged batch (or streaming micro-batch) adds its sums per product and
week as one partition, named by the batch, and the table is the sum over all partitions. Merging a batch
again overwrites its own partition with the same sums, so replays change nothing, and the result does not
depend on how lines are cut into batches. Late lines need no watermark: they add to their week whenever
they arrive.

The streaming job is Structured Streaming with ``foreachBatch``: Spark's checkpoint records the source's
progress, and a micro-batch that is replayed after a restart has the same number, hence the same partition.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import week_start
from shelfcast.operators.cleaning import rejection_reason
from shelfcast.params import DEFAULT_CLEANING, CleaningRules
from shelfcast.sources.tables import RAW_COLUMNS, read_table

DEMAND_SCHEMA = "stock_code string, week_start_date date, demand bigint, batch string"
REJECTED_SCHEMA = "reason string, n_lines bigint, batch string"


def batch_sums(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> tuple[DataFrame, DataFrame]:
    """(weekly demand sums of the clean lines, line counts of the rejected lines by rule)."""
    tagged = lines.select(*[F.col(n).cast(t).alias(n) for n, t in RAW_COLUMNS]).withColumn(
        "reason", rejection_reason(rules)
    )
    demand = (
        tagged.where(F.col("reason").isNull())
        .groupBy(F.col("StockCode").alias("stock_code"), week_start(F.col("InvoiceDate")).alias("week_start_date"))
        .agg(F.sum("Quantity").cast("bigint").alias("demand"))
    )
    rejected = tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines")
    )
    return demand, rejected


def write_batch(sums: DataFrame, path: str, batch_id: str) -> None:
    """Store a batch's sums as its partition of the table at ``path``; other batches stay as they are."""
    batch = sums.withColumn("batch", F.lit(batch_id))
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def merge_weekly_demand(lines: DataFrame, root: str, batch_id: str, rules: CleaningRules = DEFAULT_CLEANING) -> None:
    """Merge one batch of raw invoice lines into the tables under ``root``; merging it again changes nothing."""
    demand, rejected = batch_sums(lines, rules)
    write_batch(rejected, f"{root}/rejected", batch_id)
    write_batch(demand, f"{root}/demand", batch_id)


def weekly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demand per product and week over all merged batches."""
    rows = spark.read.schema(DEMAND_SCHEMA).parquet(f"{root}/demand")
    return rows.groupBy("stock_code", "week_start_date").agg(F.sum("demand").alias("demand"))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Number of rejected lines per cleaning rule over all merged batches."""
    rows = spark.read.schema(REJECTED_SCHEMA).parquet(f"{root}/rejected")
    return rows.groupBy("reason").agg(F.sum("n_lines").alias("n_lines"))


def has_other_streams(spark: SparkSession, root: str, stream: str) -> bool:
    """Whether the demand table holds batches of another stream; only partition names decide."""
    try:
        batches = spark.read.schema(DEMAND_SCHEMA).parquet(f"{root}/demand").select("batch")
    except AnalysisException:
        return False
    return not batches.where(F.col("batch").startswith("stream-") & ~F.col("batch").startswith(stream)).isEmpty()


def start_weekly_demand_stream(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    checkpoint: str,
    rules: CleaningRules = DEFAULT_CLEANING,
    available_now: bool = True,
):
    """Start the streaming job: ``source`` is a streaming DataFrame of raw invoice lines.

    Each micro-batch is merged into the demand table under ``root`` with its
    epoch id as part of its batch id; progress lives in ``checkpoint``. A new
    checkpoint needs a new ``root``. Returns the StreamingQuery.
    """

    # Epochs count from 0 in every checkpoint, so batch ids name the checkpoint too.
    stream = f"stream-{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:12]}"
    if has_other_streams(spark, root, stream):
        raise ValueError(f"{root} holds lines streamed with another checkpoint; they would count twice")

    def merge_epoch(batch: DataFrame, epoch_id: int) -> None:
        merge_weekly_demand(batch, root, f"{stream}-{epoch_id:012d}", rules)

    writer = source.writeStream.foreachBatch(merge_epoch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines of one table, a Parquet file or a folder of part files, as a stream."""
    # Only as a pattern may a stream's path name a single file.
    return spark.readStream.schema(read_table(spark, path).schema).parquet(f"{path[:-1]}[{path[-1]}]")


def stream_source(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Raw invoice lines arriving as Parquet files under ``folder`` (searched recursively,
    so arriving Parquet folders count too), matched by the file-name ``pattern``."""
    schema = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).parquet(folder).schema
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
