"""Near duplicates: a Jaccard join on five-word shingles with Bayesian pruning.

1. Equal texts become one node. Each gets 128 MinHash values of 16 bits.
2. Nodes that agree on four values in a row, at one of 32 places, share a bucket.
   A pair at the threshold of 0.8 shares none once in twenty million.
3. Within a bucket, pairs are compared a few values at a time. A pair is dropped
   as soon as the probability that it reaches the threshold, given the agreements
   so far, falls below one in a million.
4. The others are verified on their whole shingle sets.

A pair is treated in the first bucket it shares only. Large buckets are cut into
blocks, and each pair of blocks is a group of its own. Groups return counts and a
spanning forest, never pairs, so a large family of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import whole_groups
from shelfcast.llm.components import connected_components
from shelfcast.llm.storage import join_small, saved
from shelfcast.llm.text import words_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8
VALUES = 128
BAND_VALUES = 4
BANDS = VALUES // BAND_VALUES
#: Values compared before each look at the posterior probability.
STEP = 16
TOLERANCE = 1e-6
#: Most nodes of a bucket that meet in one group are twice this.
BLOCK = 512

_MIX = np.uint64(0x9E3779B97F4A7C15)


def least_agreements(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """After n compared values, the fewest agreements with which a pair goes on.

    With a uniform prior, P(similarity >= t | m of n agree) = P(Binomial(n + 1, t) <= m).
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs of many texts, and the end of each text's run of hashes.

    ``words`` are word hashes of all texts in turn, ``ends`` where each text ends.
    A text of one to four words has one shingle, its whole; an empty one has none.
    """
    starts = np.concatenate([[0], ends[:-1]])
    lengths = ends - starts
    count = np.where(lengths >= SHINGLE_WORDS, lengths - SHINGLE_WORDS + 1, np.minimum(lengths, 1))
    until = np.cumsum(count)
    text = np.repeat(np.arange(len(ends)), count)
    at = starts[text] + np.arange(until[-1] if len(until) else 0) - (until - count)[text]
    padded = np.concatenate([words.view(np.uint64), np.zeros(SHINGLE_WORDS, np.uint64)])
    value = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        word = padded[at + k]
        short = at + k >= ends[text]
        if short.any():
            word[short] = 0
        value = (value ^ word) * _MIX
        value ^= value >> np.uint64(31)
    return value, until


def minhashes(hashes: np.ndarray, until: np.ndarray) -> np.ndarray:
    """The MinHash values of each text, as rows of 16-bit numbers; zeros for empty texts."""
    rng = np.random.default_rng(11)
    flips = rng.integers(0, 2**32, VALUES, dtype=np.uint32)
    factors = rng.integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    out = np.zeros((len(until), VALUES), np.uint16)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    first = np.concatenate([[0], until[:-1]])
    filled = np.flatnonzero(until > first)
    at = 0
    while at < len(filled):  # as many texts at a time as stay in the processor's cache
        stop = max(at + 1, int(np.searchsorted(until[filled], first[filled[at]] + 65_536, "right")))
        rows = filled[at:stop]
        part = low[first[rows[0]] : until[rows[-1]]]
        offsets = first[rows] - first[rows[0]]
        for j in range(VALUES):
            out[rows, j] = np.minimum.reduceat((part ^ flips[j]) * factors[j], offsets).astype(np.uint16)
        at = stop
    return out


def _lists(column: pa.ChunkedArray | pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and ends of a list column without nulls."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def _word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _node(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = minhashes(*shingles(*_lists(batch["words"])))
        signature = pa.array([row.tobytes() for row in values], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["node"], signature], ["doc_id", "node", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, until = shingles(*_lists(batch["words"]))
        found = [np.unique(x).tobytes() for x in np.split(values, until[:-1])]
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(found, pa.binary())], ["node", "shingles"])


def promising(values: np.ndarray, a: np.ndarray, b: np.ndarray, band: np.ndarray) -> np.ndarray:
    """Which pairs of rows a, b share no earlier bucket than ``band`` and pass the Bayesian test."""
    going = np.arange(len(a))
    agreed = np.zeros(len(a), np.int16)
    for n, least in least_agreements():
        x = values[a[going], n - STEP : n] == values[b[going], n - STEP : n]
        agreed[going] += x.sum(axis=1, dtype=np.int16)
        bands = x.reshape(len(x), STEP // BAND_VALUES, BAND_VALUES).all(axis=2)
        earlier = (bands & (np.arange(n // BAND_VALUES - bands.shape[1], n // BAND_VALUES) < band[going][:, None])).any(axis=1)
        going = going[(agreed[going] >= least) & ~earlier]
    return going


def _matrix(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, VALUES)


def _pairs(group: np.ndarray, block: np.ndarray, alone: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group, from sorted groups; of two blocks only pairs across them."""
    for step in range(1, len(group)):
        a = np.flatnonzero(group[step:] == group[:-step])
        if not len(a):
            return
        b = a + step
        fit = alone[a] | (block[a] != block[b])
        yield a[fit], b[fit]


def _alive(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Members of sorted groups that have a promising partner there."""
    for frame in whole_groups(frames, "group"):
        yield _with_partner(frame)


def _with_partner(frame: pd.DataFrame) -> pd.DataFrame:
    alive = np.zeros(len(frame), bool)
    values, band = _matrix(frame.signature), frame.band.to_numpy()
    columns = (frame[c].to_numpy() for c in ("group", "block", "alone"))
    for a, b in _pairs(*columns):
        going = promising(values, a, b, band[a])
        alive[a[going]] = alive[b[going]] = True
    return frame.loc[alive, ["group", "band", "block", "alone", "node"]]


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of elements that each two sets share."""
    sizes = [len(s) for s in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[element] > 1  # others are in no intersection
    owner, element = owner[common], np.unique(element[common], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, 4096):
        lo, hi = np.searchsorted(element, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[lo:hi], element[lo:hi] - start] = 1
        out += part @ part.T
    return out


def _verified(frame: pd.DataFrame) -> pd.DataFrame:
    """Per member its links within the group, and the smallest node that links connect it with."""
    sets = [np.frombuffer(s, np.uint64) for s in frame.shingles]
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    values, band = _matrix(frame.signature), int(frame.band.iloc[0])
    columns = (frame[c].to_numpy() for c in ("group", "block", "alone"))
    linked = np.zeros(shared.shape, bool)
    for a, b in _pairs(*columns):
        going = promising(values, a, b, np.full(len(a), band))
        a, b = a[going], b[going]
        # In whole numbers: shared / union >= 8 / 10.
        close = 10 * shared[a, b] >= round(10 * THRESHOLD) * (sizes[a] + sizes[b] - shared[a, b])
        linked[a[close], b[close]] = linked[b[close], a[close]] = True
    nodes, copies = frame.node.to_numpy(), frame.copies.to_numpy()
    label = nodes.copy()
    while True:  # spread the smallest node
        near = np.where(linked, label[None, :], label[:, None]).min(axis=1)
        if (near >= label).all():
            break
        label = np.minimum(label, near)
    links = (linked * copies[None, :]).sum(axis=1)
    out = pd.DataFrame({"a": nodes, "b": label, "links": links})
    return out[links > 0]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, node, class, class_id and n_links of every document.

    Documents whose shingle sets have a Jaccard similarity of 0.8 or more are
    linked; a class is what links connect, and ``class`` its smallest node, which
    holds for missing and shared doc_ids too. ``class_id`` is the smallest doc_id of
    the class, ``n_links`` the number of other documents that the document is
    linked with, equal copies included. Texts without words (null ones too) are
    equal copies if their texts are.
    """
    texts = docs.select("doc_id", "text", _node(F.col("text")).alias("node"))
    signed = saved(
        texts.select("doc_id", "node", _word_hashes(F.col("text")).alias("words")).mapInArrow(
            _signed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, node long, signature binary"
        ),
        "minhashes",
    )
    nodes = saved(
        signed.groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature")
        ),
        "distinct-texts",
    )

    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 8 * i + 1, 8)) for i in range(BANDS)])
    placed = nodes.where(F.col("signature") != F.lit(bytes(2 * VALUES))).select("node", F.posexplode(keys).alias("band", "key"))
    shared = saved(placed.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = (
        join_small(placed, shared, ["band", "key"])
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node", "band", "block",
            (F.col("block") == F.col("other")).alias("alone"),
            F.xxhash64("band", "key", F.least("block", "other"), F.greatest("block", "other")).alias("group"),
        )
    )
    alive = saved(
        members.join(nodes.select("node", "signature"), "node")
        .repartition("group")
        .sortWithinPartitions("group", "node")
        .mapInPandas(_alive, "group long, band int, block int, alone boolean, node long"),
        "candidates",
    )

    chosen = saved(alive.select("node").distinct().join(nodes, "node"), "candidate-texts")
    first = join_small(texts, chosen.select("node", F.col("doc_id").alias("first")), ["node"]).where(
        F.col("doc_id").eqNullSafe(F.col("first"))
    )
    sets = saved(
        first.select("node", _word_hashes(F.col("text")).alias("words")).mapInArrow(_sets, "node long, shingles binary"),
        "shingle-sets",
    ).dropDuplicates(["node"])
    linked = saved(
        alive.join(chosen.drop("doc_id"), "node")
        .join(sets, "node")
        .groupBy("group")
        .applyInPandas(_verified, "a long, b long, links long"),
        "links",
    )

    classes = connected_components(linked).withColumnRenamed("component", "class")
    ids = classes.join(nodes.select("node", "doc_id"), "node").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    links = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = nodes.select("node", "doc_id", "copies").join(classes.join(ids, "class").join(links, "node"), "node", "left")
    per_node = saved(
        known.select(
            "node",
            F.coalesce("class", "node").alias("class"),
            F.coalesce("class_id", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "classes",
    )
    return join_small(signed.select("doc_id", "node"), per_node, ["node"])


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """Of every class of near duplicates the document with the smallest doc_id, with its own columns.

    Documents are told apart by text and doc_id together, so doc_ids may be null
    (these come last) or shared by different texts. Of rows with the same text and
    doc_id one stays.
    """
    found = saved(near_duplicates(docs).select("doc_id", "node", "class"), "near-classes")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "node")
    first = saved(
        found.groupBy("class").agg(F.count("*").alias("n"), F.min(order).alias("first")).where("n > 1").drop("n"),
        "near-first",
    )
    copies = saved(
        join_small(found, first, ["class"])
        .groupBy(F.col("node").alias("__node"), F.col("doc_id").alias("__id"), order.eqNullSafe(F.col("first")).alias("__chosen"))
        .agg(F.count("*").alias("n"))
        .where("n > 1 or not __chosen")
        .drop("n"),
        "near-copies",
    )
    same = [_node(F.col("text")) == F.col("__node"), F.col("doc_id").eqNullSafe(F.col("__id"))]
    kept = join_small(docs, copies, same, "left_anti")
    repeated = copies.where("__chosen")
    if repeated.isEmpty():
        return kept
    row = F.struct(*docs.columns)
    once = (
        join_small(docs, repeated, same)
        .groupBy("__node", "__id")
        .agg(F.min_by(row, F.xxhash64(F.to_json(row))).alias("row"))
        .select("row.*")
    )
    return kept.unionByName(once)
