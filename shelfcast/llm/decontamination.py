"""Finding benchmark items inside training documents.

An item counts as contained when a document has at least 80% of its five-word
shingles. Long documents share next to no MinHash values with short items, so the
items are sketched instead, partitioned by size: an item keeps as many of its
smallest shingle hashes as a document may lack of its size class, and one more.
A document that contains the item therefore has at least one of them, however
long it is, and the search loses nothing. Candidates are then verified by exact
containment. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import join_small, saved
from shelfcast.llm.text import let, shingle_hashes, words_of

SHINGLE_WORDS = 5
MIN_PERCENT = 80


def text_shingles(text: Column) -> Column:
    """The distinct shingle hashes of a text, whatever its case."""
    hashed = F.transform(words_of(F.lower(text)), lambda w: F.xxhash64(w))
    return F.array_distinct(let(hashed, lambda w: shingle_hashes(w, SHINGLE_WORDS)))


def item_sketches(items: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per item its shingles, their number and the MinHash values of its size class."""
    shingled = items.select("item_id", F.array_sort(text_shingles(F.col("text"))).alias("shingles"))
    shingled = shingled.where(F.size("shingles") > 0).withColumn("n_shingles", F.size("shingles"))
    size_class = F.pow(F.lit(2), F.ceil(F.log2("n_shingles"))).cast("int")
    lacking = F.floor((100 - min_percent) * size_class / 100).cast("int")
    return shingled.withColumn("minhashes", F.slice("shingles", 1, lacking + 1))


def contained_items(docs: DataFrame, items: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Pairs of document and contained item: doc_id, text_hash, item_id, n_shingles, n_shared, containment.

    Items of under five words have no shingle and are never reported; null texts
    count as empty. Equal rows of documents give one pair.
    """
    sketches = saved(item_sketches(items, min_percent), "benchmark-sketches")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def probed(texts: DataFrame, column: str) -> DataFrame:
        """Shingles of the texts that are among the items' hashes in ``column``."""
        found = texts.select("doc_id", "text_hash", F.explode(text_shingles(F.col("text"))).alias("shingle"))
        wanted = saved(sketches.select("item_id", F.explode(column).alias("shingle")), "benchmark-hashes")
        return join_small(found, wanted, ["shingle"])

    candidates = saved(probed(keyed, "minhashes").select("doc_id", "text_hash", "item_id").distinct(), "benchmark-candidates")
    texts = saved(candidates.select("text_hash").distinct(), "benchmark-texts")
    pair = [F.col("doc_id").eqNullSafe(F.col("c_doc")), F.col("text_hash") == F.col("c_text"), F.col("item_id") == F.col("c_item")]
    shared = (
        probed(join_small(keyed, texts, ["text_hash"], "left_semi"), "shingles")
        .join(candidates.toDF("c_doc", "c_text", "c_item"), pair, "left_semi")
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.count_distinct("shingle").alias("n_shared"))
    )
    return (
        shared.join(sketches.select("item_id", "n_shingles"), "item_id")
        .where(100 * F.col("n_shared") >= min_percent * F.col("n_shingles"))
        .select("doc_id", "text_hash", "item_id", "n_shingles", "n_shared", (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
    )


def without_items(docs: DataFrame, items: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The documents that contain no benchmark item, with their own columns."""
    leaked = saved(contained_items(docs, items, min_percent).select(F.col("text_hash").alias("__text")).distinct(), "leaked")
    return join_small(docs.withColumn("__text", F.xxhash64("text")), leaked, ["__text"], "left_anti").select(*docs.columns)
