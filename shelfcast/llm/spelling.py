"""Groups spelling variants: words that differ by one inserted, deleted or replaced letter.

Every word is a path in a trie, and its reversal a path in a second trie. Both
tries' nodes are numbered, so a pair of integers (prefix node, suffix node) says
which letters surround a position. Words meet on such pairs:

* two words that meet with one letter skipped in each differ by a replacement;
* a word with one letter skipped meets the word that lacks this letter at the
  pair of nodes around the gap.

No dictionary of strings is shuffled, only pairs of numbers. At most one word per
letter of the alphabet skips a letter at the same pair, so all groups are small, and
each is summed up (count and best words) without listing its pairs.

A node's number follows from its parent's number and its letter, modulo the prime
2^61 - 1, so tasks number the tries without talking to each other. Two pairs of
different nodes are the same with a chance of about 2^-122.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PRIME = 2**61 - 1
FACTOR = 1_000_003_019_871


def node_numbers(letters: str) -> list[int]:
    """Numbers of the trie nodes on the path of ``letters``, from the root (0)."""
    return list(accumulate(letters, lambda parent, c: (parent * FACTOR + ord(c)) % PRIME, initial=0))


def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word (id, word), the node pairs around every skipped letter and every gap.

    ``skips`` tells the two apart. ``counts`` marks, in a run of equal letters, the first: skipping any
    of them gives the same word.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            columns = ([], [], [], [], [])
            part = batch.slice(start, 1000)
            for number, word in zip(part.column("id").to_pylist(), part.column("word").to_pylist()):
                size = len(word)
                before, after = node_numbers(word), node_numbers(word[::-1])[::-1]
                first = [i == 0 or word[i - 1] != word[i] for i in range(size)]
                columns[0].extend([number] * (2 * size + 1))
                columns[1].extend(before[:size] + before)
                columns[2].extend(after[1:] + after)
                columns[3].extend([True] * size + [False] * (size + 1))
                columns[4].extend(first + [True] * (size + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.bool_()] * 2)],
                names=["id", "before", "after", "skips", "counts"],
            )


def count_words(words: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and its number of rows ``n``, for words long and frequent enough."""
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def near_words(ranked: DataFrame) -> DataFrame:
    """For each ``id`` with near words, their number ``n_near`` and the smallest id among them, ``best``."""
    pairs = ranked.select("id", "word").mapInArrow(
        positions, "id long, before long, after long, skips boolean, counts boolean"
    )
    # At a node pair there are words that skip a letter, and perhaps the one word that has none there.
    place = Window.partitionBy("before", "after")
    skipping = Window.partitionBy("before", "after", "skips")
    shorter = F.min(F.when(~F.col("skips"), F.col("id"))).over(place)
    longer = F.when(F.col("skips") & F.col("counts"), F.col("id"))
    other = F.when(
        F.col("id") == F.min("id").over(skipping), F.lead("id").over(skipping.orderBy("id"))
    ).otherwise(F.min("id").over(skipping))
    met = pairs.select(
        "id",
        "skips",
        F.count(F.lit(1)).over(skipping).alias("n_skipping"),
        other.alias("other"),
        F.when(F.col("counts"), shorter).alias("shorter"),
        F.count(longer).over(place).alias("n_longer"),
        F.min(longer).over(place).alias("longer"),
    )
    n_near = F.when(F.col("skips"), F.col("n_skipping") - 1 + F.col("shorter").isNotNull().cast("long"))
    return (
        met.select(
            "id",
            F.coalesce(n_near, F.col("n_longer")).alias("n_near"),
            F.when(F.col("skips"), F.least("other", "shorter")).otherwise(F.col("longer")).alias("best"),
        )
        .where(F.col("n_near") > 0)
        .groupBy("id")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def follow(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``, the last word reached from ``id`` by going from word to ``form`` again and again.

    Every pass doubles the steps taken. Forms at least double in frequency, so a few passes do.
    """
    roots = forms.select("id", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = saved(
            roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), "next"), "roots"
        )
        if roots.where(F.col("next").isNotNull()).isEmpty():
            return roots.select("id", "root")
        roots = roots.drop("next")


def group_spellings(words: DataFrame, min_letters: int = 5, min_count: int = 3, factor: int = 2) -> DataFrame:
    """Every frequent word with the more frequent word that it is probably a variant of.

    ``words`` has a row per occurrence in its column ``word``; other columns are ignored. Words need
    ``min_letters`` letters and ``min_count`` occurrences. A word's ``form`` is its most frequent near word
    (ties: the first by code point) if that is at least ``factor`` times as frequent, else null, and
    ``root`` is where following the forms ends. Null words are skipped; an empty table gives no rows.
    """
    counted = count_words(words, min_letters, min_count)
    # Numbered from the most frequent word on, so that the smallest number is the best word.
    order = [F.desc("n"), F.asc("word")]
    ranked = saved(
        saved(counted, "words").repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("id", F.monotonically_increasing_id()),
        "ranked-words",
    )
    best = ranked.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = saved(
        ranked.join(near_words(ranked), "id", "left").join(best, "best", "left"), "near-words"
    )
    is_form = F.col("form_n") >= factor * F.col("n")
    roots = follow(near.where(is_form).select("id", F.col("best").alias("form")))
    named = roots.join(ranked.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    return near.join(named.select("id", "root_word"), "id", "left").select(
        "word",
        F.when(is_form, F.col("form")).alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    )


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in ``text``; only A to Z are lower-cased. Null texts have none."""
    lowered = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
