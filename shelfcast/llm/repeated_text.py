"""Removing long passages that occur more than once, byte by byte.

A byte goes if a string of 400 bytes that covers it also starts anywhere else.

1. Of every 400-byte string, the 200-byte piece with the smallest hash is its
   anchor. Equal strings have equal anchors, so they meet under the same key.
   Neighbouring strings share anchors: a document has about one per 100 bytes.
2. The stretch of text around an anchor that occurs twice as a whole is repeated.
3. Other stretches that share an anchor are compared by a suffix array of each
   such group. Anchors shared by very many different stretches are resolved by the
   hashes of their 400-byte strings instead, so that no group grows with the corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import whole_groups
from shelfcast.llm.storage import join_small, saved
from shelfcast.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 400
ANCHOR = 200
#: String starts handled at a time; positions within take PLACE_BITS bits.
SLICE = 1 << 19
PLACE_BITS = 20
#: Groups of more stretches than this are resolved by hashes.
MAX_GROUP = 1024
#: Ids of texts and byte ranges take 16 bytes at most, so more of them can be broadcast.
BROADCAST_IDS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTES = np.random.default_rng(3).integers(0, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class StringHashes:
    """Hashes of any substrings of some bytes."""

    def __init__(self, data: np.ndarray):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), out=sums[1:])
        self.sums, self.inverse = sums, _powers(_INVERSE, len(data))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of 400-byte strings with one anchor: anchor hash, stretch hash, first start, starts, anchor's offset."""
    for low in range(0, len(text) - LENGTH + 1, SLICE):
        data = np.frombuffer(text, np.uint8, min(SLICE + LENGTH - 1, len(text) - low), low)
        hashes = StringHashes(data)
        at = np.arange(len(data) - ANCHOR + 1)
        pieces = hashes.of(at, at + ANCHOR)
        mask = np.uint64((1 << PLACE_BITS) - 1)
        least, width, wanted = (pieces & ~mask) | at.astype(np.uint64), 1, LENGTH - ANCHOR + 1
        while width < wanted:  # the minimum of ever wider runs; of equal hashes the first counts
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & mask).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        count = np.diff(first, append=len(anchor))
        anchor = anchor[first]
        whole = hashes.of(first, first + count + LENGTH - 1) ^ (anchor - first).astype(np.uint64)
        yield pieces[anchor].view(np.int64), whole.view(np.int64), first + low, count, anchor - first


def _extents(items: list[bytes]) -> list[int]:
    """How many leading bytes each item shares with any other: those it shares with a neighbour in order."""
    order = sorted(range(len(items)), key=items.__getitem__)
    out = [0] * len(items)
    for a, b in zip(order, order[1:]):
        same = len(os.path.commonprefix([items[a], items[b]]))
        out[a], out[b] = max(out[a], same), max(out[b], same)
    return out


def repeated_starts(parts: list[bytes], offsets: list[int], counts: list[int]) -> list[np.ndarray]:
    """For each stretch of one anchor, which of its 400-byte strings also start in another.

    The suffix array holds what a stretch shares with any other before the anchor
    and after it, plus a byte. What all share from the anchor on is one symbol.
    """
    shared = len(os.path.commonprefix([p[o:] for p, o in zip(parts, offsets)]))
    before = _extents([p[:o][::-1] for p, o in zip(parts, offsets)])
    after = _extents([p[o + shared :] for p, o in zip(parts, offsets)])
    found = [np.zeros(n, bool) for n in counts]
    text: list[int] = []
    begin = {}
    for i, (part, offset) in enumerate(zip(parts, offsets)):
        if before[i] + shared + after[i] >= LENGTH:
            begin[i] = len(text)
            end = offset + shared
            text += [*part[offset - before[i] : offset], 256, *part[end : end + after[i] + 1], 257 + i]
    if not text:
        return found
    until = [0, *accumulate(shared if s == 256 else 1 for s in text)]
    order = suffix_array(text)
    same = [*common_prefixes(text, order), 0]
    long = bytearray(len(text))
    for k, at in enumerate(order):  # a suffix shares most with one of its neighbours in order
        long[at] = until[at + max(same[k], same[k + 1])] - until[at] >= LENGTH
    for i, b in begin.items():
        first = offsets[i] - before[i]
        starts = np.frombuffer(long, np.uint8, max(0, counts[i] - first), b)
        found[i][first:] = starts.astype(bool)
    return found


def _runs(found: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Byte ranges that runs of repeated strings cover."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
    return [(start + int(a), start + int(b) - 1 + LENGTH) for a, b in edges.reshape(-1, 2)]


def _stretch_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["anchor", "whole", "start", "count", "offset"]
    for frame in frames:
        nodes, found = [], []
        for node, text in zip(frame.node, frame.bytes):
            for columns in stretches(bytes(text)):
                nodes.append(np.full(len(columns[0]), node))
                found.append(columns)
        if found:
            yield pd.DataFrame({"node": np.concatenate(nodes)} | {n: np.concatenate(c) for n, c in zip(names, zip(*found))})


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of stretches, or for those of large groups the hashes of their strings."""
    for frame in frames:
        rows = []
        for node, text, found in zip(frame.node, frame.bytes, frame.found):
            text = bytes(text)
            for r in found:
                part = text[r["start"] : r["start"] + r["count"] + LENGTH - 1]
                hashes = None
                if r["large"]:
                    at = np.arange(r["count"])
                    hashes = StringHashes(np.frombuffer(part, np.uint8)).of(at, at + LENGTH).view(np.int64)
                    part = None
                rows.append((node, r["anchor"], r["start"], r["count"], r["offset"], part, hashes))
        yield pd.DataFrame(rows, columns=["node", "anchor", "start", "count", "offset", "part", "hashes"])


def _compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated byte ranges of the stretches of each anchor, from rows sorted by anchor."""
    for frame in whole_groups(frames, "anchor"):
        anchor, node, start, part, offset, count = (
            frame[c].tolist() for c in ("anchor", "node", "start", "part", "offset", "count")
        )
        edges = [0, *(i for i in range(1, len(anchor)) if anchor[i] != anchor[i - 1]), len(anchor)]
        rows = []
        for a, b in zip(edges, edges[1:]):
            for i, found in enumerate(repeated_starts([bytes(p) for p in part[a:b]], offset[a:b], count[a:b]), a):
                if found.any():
                    rows += [(node[i], *run) for run in _runs(found, start[i])]
        yield pd.DataFrame(rows, columns=["node", "begin", "end"])


def repeated_spans(docs: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """node (hash of the text), begin and end of byte ranges whose 400-byte strings are repeated; they may overlap."""
    texts = docs.select(F.xxhash64("text").alias("node"), F.col("text").cast("binary").alias("bytes")).where(
        F.length("bytes") >= LENGTH
    )
    found = saved(
        texts.mapInPandas(_stretch_rows, "node long, anchor long, whole long, start long, count long, offset long"),
        "stretches",
    )
    distinct = saved(
        found.groupBy("anchor", "whole").agg(
            F.count("*").alias("times"), F.min(F.struct("node", "start", "count", "offset")).alias("one")
        ),
        "distinct-stretches",
    )
    twice = distinct.where("times > 1").select("anchor", "whole")
    whole = found.join(twice, ["anchor", "whole"]).select(
        "node", F.col("start").alias("begin"), (F.col("start") + F.col("count") + LENGTH - 1).alias("end")
    )

    groups = distinct.groupBy("anchor").agg(F.count("*").alias("members")).where("members > 1")
    open_ = saved(distinct.join(groups, "anchor").select("anchor", "members", "one.*"), "open-stretches")
    # As many per text as fit into it.
    by_text = open_.groupBy("node").agg(
        F.collect_list(F.struct("anchor", (F.col("members") > max_group).alias("large"), "start", "count", "offset")).alias("found")
    )
    nodes = saved(open_.select("node").distinct(), "open-texts")
    wanted = join_small(texts, nodes, ["node"], "left_semi", BROADCAST_IDS).dropDuplicates(["node"])
    pieces = saved(
        wanted.join(by_text, "node").mapInPandas(
            _cut, "node long, anchor long, start long, count long, offset long, part binary, hashes array<long>"
        ),
        "pieces",
    )
    compared = (
        pieces.where("part is not null")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_compared, "node long, begin long, end long")
    )
    strings = pieces.where("part is null").select("node", "start", F.posexplode("hashes").alias("at", "string"))
    equal = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    hashed = strings.join(equal, "string").select(
        "node", (F.col("start") + F.col("at")).alias("begin"), (F.col("start") + F.col("at") + LENGTH).alias("end")
    )
    return whole.union(compared).union(hashed)


def _joined(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Ranges in order, those that touch or overlap as one."""
    out: list[list[int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return out


def _merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        joined = [_joined([(s["begin"], s["end"]) for s in spans]) for spans in frame.spans]
        yield pd.DataFrame({"node": frame.node, "spans": joined})


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, kept (the remaining bytes), n_bytes, n_removed, n_spans and kept_sha256 of every document.

    Null texts are empty, texts under 400 bytes stay whole, and of equal long texts
    nothing stays. Strings are judged on the input, not on what is left.
    """
    listed = repeated_spans(docs).distinct().groupBy("node").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    spans = saved(listed.mapInPandas(_merged, "node long, spans array<array<long>>"), "spans")
    if (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_IDS:
        spans = F.broadcast(spans)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("node"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"))

    def cleaned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, spans in zip(frame.bytes, frame.spans):
                text = bytes(text)
                runs = [] if spans is None else spans
                edges = [0, *(x for run in runs for x in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((kept, len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
            out = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
            out.insert(0, "doc_id", frame.doc_id.to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, "node", "left").mapInPandas(
        cleaned, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
