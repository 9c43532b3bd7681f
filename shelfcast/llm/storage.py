"""Intermediate tables in the folder that the cluster shares, and joins with small tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.tables import work_root

#: Tables of up to this many rows (a few numbers and short strings each) are broadcast.
BROADCAST_ROWS = 50_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor repeats only the work after the last
    saved table. The tables stay until the folder is cleared.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/corpus/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_small(
    df: DataFrame, small: DataFrame, on: list[str] | list[Column], how: str = "inner", limit: int = BROADCAST_ROWS
) -> DataFrame:
    """Join with a saved table that is usually small.

    The table is counted first. It is broadcast up to ``limit`` rows;
    beyond that the join shuffles, and adaptive execution splits hot keys.
    """
    return df.join(F.broadcast(small) if small.count() <= limit else small, on, how)


def smallest_hashes(df: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """About ``rows`` rows, those with the smallest hash of ``columns``: the same ones on every run."""
    total = df.count()
    if total <= rows:
        return df
    limit = int(2**63 * (2 * rows / total - 1))
    return df.where(F.xxhash64(*columns) < F.lit(limit))
