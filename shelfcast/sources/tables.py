"""Scans and sinks.

Raw invoice lines are read by column *name* and cast to declared types: a
supplied schema is applied by position in Spark's CSV reader, which would
silently read the wrong columns of the wider raw file. Stage tables are
Parquet, published as immutable versions so a rerun replaces a table without
deleting the earlier one and a reader never sees a half-written version.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, is_dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The five raw columns the pipeline uses, with their declared types.
RAW_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Invoice", "string"),
    ("StockCode", "string"),
    ("Quantity", "bigint"),
    ("InvoiceDate", "timestamp_ntz"),
    ("Price", "double"),
)

#: Types of the stage tables' columns, for files that carry none. Product codes stay text.
STAGE_TYPES = {
    "week_start_date": "date",
    "demand": "bigint",
    "actual": "bigint",
    "unit_price": "double",
    **dict.fromkeys(("p33", "p50", "p67", "p82", "p90"), "double"),
}


#: Commas separate, quotes are doubled, and quoted text keeps its white space and line breaks. An empty text is
#: written as "", a null as nothing.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: What Spark's reader is told to return for "", so that it can be told from a null.
EMPTY_TEXT = "\x00empty\x00"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a stage table (Parquet by default, CSV with header when the path ends in .csv).

    Columns of a CSV file get their declared types (``STAGE_TYPES``).

    Fails with FileNotFoundError when the input does not exist.
    """
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    try:
        if fmt == "csv":
            return read_csv(spark, path)
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input table not found: {path}") from exc
        raise


def read_csv(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """A stage table from CSV text with a header, in the dialect ``CSV_DIALECT``.

    Columns are found by name, whatever their order, and get their declared types (``STAGE_TYPES``; others are
    text). With ``columns``, only these are returned, and a missing one is an error. A file is read by one
    task, as a quoted text may hold line breaks; tables written here have many files.
    """
    table = spark.read.options(**CSV_DIALECT, multiLine="true", emptyValue=EMPTY_TEXT).csv(path)
    missing = [c for c in columns or () if c not in table.columns]
    if missing:
        raise ValueError(f"the table at {path} lacks the columns {missing}; it has {table.columns}")
    return table.select(
        *[
            F.when(F.col(c) != EMPTY_TEXT, F.col(c)).when(F.col(c) == EMPTY_TEXT, "").cast(STAGE_TYPES.get(c, "string")).alias(c)
            for c in columns or table.columns
        ]
    )


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The raw invoice lines: Invoice, StockCode, Quantity, InvoiceDate, Price.

    Columns are taken by name from a wider table (Description, customer and
    country are skipped) and cast to their declared types. No row is filtered.
    """
    raw = read_table(spark, path)
    missing = [name for name, _ in RAW_COLUMNS if name not in raw.columns]
    if missing:
        raise ValueError(f"raw invoice lines at {path} lack columns {missing}")
    return raw.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in RAW_COLUMNS])


def work_root(spark: SparkSession) -> str:
    """Shared folder for stage tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh temporary folder, which also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="shelfcast-")
    sc.setCheckpointDir(root)
    return root


def input_state(spark: SparkSession, path: str) -> str:
    """The state of a table's files: it changes with their names, sizes or times. No content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = files.select("path", "length", "modificationTime").agg(
        F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    )
    return ":".join(map(str, state.first()))


def table_key(*made_from) -> str:
    """Short key of what a table was made from: input states, settings and other keys."""

    def plain(value):
        return asdict(value) if is_dataclass(value) else sorted(value)

    return hashlib.sha256(json.dumps(made_from, default=plain, sort_keys=True).encode()).hexdigest()[:16]


def append_commit(spark: SparkSession, log_path: str, **fields: str) -> None:
    """Append one row to a commit log (a Parquet folder only ever appended to)."""
    row = spark.range(1).select(*[F.lit(v).alias(k) for k, v in fields.items()])
    row.coalesce(1).write.mode("append").parquet(log_path)


def read_commits(spark: SparkSession, log_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(log_path)
    except AnalysisException:
        return None


class StageStore:
    """Versioned Parquet stage tables under one root folder.

    ``write`` stores a new version ``<root>/<name>/v=<stamp>`` and, once the
    write has succeeded, appends the version to ``<root>/<name>/commits``.
    ``read`` returns the newest committed version, so a new write replaces the
    table for readers, a failed write is never seen, and nothing is deleted.
    A version can carry the key of what it was made from (:func:`table_key`), by
    which a rerun finds the tables that it need not make again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, name: str, fmt: str = "parquet", key: str = "", **options: str) -> str:
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/v={stamp}"
        if fmt == "csv":
            options = {**CSV_DIALECT, "maxRecordsPerFile": "1000000", **options}
        df.write.mode("errorifexists").format(fmt).options(**options).save(path)
        append_commit(self.spark, f"{self.root}/{name}/commits", version=stamp, path=path, key=key)
        return path

    def publish(self, df: DataFrame, name: str, key: str = "", reuse: bool = False) -> DataFrame:
        """Write ``df`` and read it back; with ``reuse``, a version stored under ``key`` is read instead."""
        return self.read_path((reuse and self.latest(name, key)) or self.write(df, name, key=key))

    def publish_all(self, tables: dict[str, DataFrame], key: str = "", reuse: bool = False) -> list[DataFrame]:
        """:meth:`publish` for several tables at once: small jobs that would leave most cores idle one by one."""
        with ThreadPoolExecutor(len(tables)) as pool:
            return list(pool.map(lambda name: self.publish(tables[name], name, key, reuse), tables))

    def read_path(self, path: str, fmt: str = "parquet") -> DataFrame:
        """Read a version returned by :meth:`write`."""
        return self.spark.read.format(fmt).load(path)

    def latest(self, name: str, key: str | None = None) -> str | None:
        """Path of the newest version, or of the newest one stored under ``key``."""
        commits = read_commits(self.spark, f"{self.root}/{name}/commits")
        if commits is None:
            return None
        if key is not None:
            commits = commits.where(F.col("key") == key)
        return commits.agg(F.max_by("path", "version")).first()[0]

    def read(self, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"stage table {name!r} has no committed version under {self.root}")
        return self.spark.read.format(fmt).options(**options).load(path)

    def hand_over_csv(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as CSV text, replacing an earlier version, and read it back as the next stage does."""
        return read_csv(self.spark, self.write(df, name, "csv"), tuple(df.columns))

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None
