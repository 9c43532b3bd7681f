"""Shuffling a corpus into shards by a keyed permutation of row numbers.

Rows are numbered by their content, a Feistel network permutes the numbers, and
cycle walking keeps them in range. The permuted number gives shard and slot, so
counts differ by one at most, any place can be computed without a table, and the
order does not depend on how the input was partitioned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from shelfcast.llm.storage import saved

SHARDS = 24
SEED = 20_240_229
ROUNDS = 6
#: Row numbers are dealt out within this many hash buckets.
BUCKETS = 4096


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """A keyed hash of the half blocks."""
    x = (half + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def permuted(numbers: np.ndarray, total: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """A permutation of 0 .. total - 1, applied to ``numbers``; ``inverse`` undoes it."""
    bits = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    keys = [seed * 1_000_003 + 7919 * r for r in range(ROUNDS)]

    def block(x: np.ndarray) -> np.ndarray:
        left, right = x >> bits, x & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (_mixed(left, key) & mask), left
            else:
                left, right = right, left ^ (_mixed(right, key) & mask)
        return (left << bits) | right

    out = np.array(numbers, dtype=np.uint64)
    walking = np.arange(len(out))
    with np.errstate(over="ignore"):
        while len(walking):  # numbers that leave the range go on until they return
            out[walking] = block(out[walking])
            walking = walking[out[walking] >= np.uint64(total)]
    return out.astype(np.int64)


def _row_hash(docs: DataFrame) -> Column:
    """Hash of all columns. Nested ones count as JSON, as maps have no hash.

    Nulls leave a hash as it is, so which columns are null counts as well.
    """
    parts = []
    for field in docs.schema:
        column = F.col(f"`{field.name}`")
        nested = field.dataType.typeName() in ("map", "struct", "array")
        parts += [F.to_json(F.struct(column), {"ignoreNullFields": "false"}) if nested else column, column.isNull()]
    return F.xxhash64(*parts)


def row_numbers(docs: DataFrame) -> DataFrame:
    """Number rows from 0 by their content: doc_id, size, text_crc32, row_hash, first, copies.

    Equal rows are combined before the shuffle and get ``copies`` numbers from
    ``first`` on, so a repeated row never fills a task.
    """
    text = F.coalesce("text", F.lit(""))
    keys = ["doc_id", "size", "text_crc32", "row_hash"]
    counted = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            _row_hash(docs).alias("row_hash"),
        )
        .groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "row_hash"), F.lit(BUCKETS))),
        "row-keys",
    )
    # One row per bucket, so this window stays small.
    starts = counted.groupBy("bucket").agg(F.sum("copies").alias("n")).select(
        "bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start")
    )
    inside = F.sum("copies").over(Window.partitionBy("bucket").orderBy(*keys)) - F.col("copies")
    return (
        counted.withColumn("inside", inside)
        .join(F.broadcast(starts), "bucket")
        .select(*keys, (F.col("start") + F.col("inside")).alias("first"), "copies")
    )


def _placed(numbered: DataFrame, total: int, shards: int, seed: int) -> DataFrame:
    """Replace first and copies by one row per copy with its shard and slot."""

    @pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, seed))

    each = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("copies") - 1))
    return (
        numbered.withColumn("first", each)
        .withColumn("first", place("first"))
        .withColumns({"shard": (F.col("first") % shards).cast("int"), "slot": F.floor(F.col("first") / shards)})
        .drop("first", "copies")
    )


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and checksum.

    Counts of shards differ by one at most, and slots are gapless from 0. Null
    texts count as empty, equal rows get places of their own, and an empty table
    gives an empty result.
    """
    numbered = saved(row_numbers(docs), "row-numbers")
    total = numbered.agg(F.sum("copies")).first()[0] or 0
    return _placed(numbered, total, shards, seed).select("doc_id", "size", "text_crc32", "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The documents with all their columns and the columns shard and slot.

    A column of the input that is called shard or slot is replaced.
    """
    numbered = saved(row_numbers(docs), "row-numbers")
    total = numbered.agg(F.sum("copies")).first()[0] or 0
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    hashed = docs.withColumn("__row", _row_hash(docs))
    places = numbered.select(F.col("row_hash").alias("__row"), F.xxhash64("doc_id").alias("__id"), "first", "copies")
    once = hashed.select(
        F.struct(*[f"`{c}`" for c in names]).alias("__doc"), "__row", F.xxhash64("doc_id").alias("__id")
    ).dropDuplicates(["__row", "__id"])
    return _placed(once.join(places, ["__row", "__id"]), total, shards, seed).select("__doc.*", "shard", "slot")
