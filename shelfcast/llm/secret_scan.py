"""Finding secrets: fixed patterns, and a small character network for what they miss.

The patterns find assignments to password-like names, access keys and long
hexadecimal runs. Their findings, and other long runs of key characters, are the
labelled examples for a convolutional network over the characters of a candidate
and its surroundings. It learns from the distinct examples of all texts, in groups
whose networks are averaged after every epoch (McMahan et al. 2017), and then judges
every candidate of every text. There are two such networks, so that no candidate is
judged by one that learnt from it. The threshold is calibrated on the findings, so that
few of them would be missed.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import saved

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: What the network judges.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: A text without any of these, in lower case, has no assignment.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

KINDS = ("assign", "access", "hex", "model")
#: Examples of the more frequent label that a group learns from. Beyond ``MAX_GROUPS`` groups, each gets more.
GROUP_EXAMPLES, MAX_GROUPS = 4_000, 256
#: Share of unseen findings that the threshold has to catch.
MIN_RECALL = 0.98
#: Characters judged at a time, and those around them.
PIECE, AROUND = 40, 12
WIDTH, FILTERS, EMBEDDED = 5, 16, 8

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Findings of the patterns as (start, end, kind), in order of start and kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, base: list[Span]) -> tuple[list[tuple[int, int]], list[bool]]:
    """Runs of key characters, and whether each meets a finding of the patterns."""
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    return runs, [any(s < end and start < e for s, e, _ in base) for start, end in runs]


def encoded(text: str, runs: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character codes of each run in pieces with their surroundings, each piece's run, and which network judges it."""
    pieces, owner = [], []
    judge = np.array([zlib.crc32(text[start:end].encode()) % 2 for start, end in runs], dtype=np.int64)
    for i, (start, end) in enumerate(runs):
        for at in range(start, end, PIECE):
            before = text[max(0, at - AROUND) : at].rjust(AROUND, "\0")
            pieces.append((before + text[at : at + PIECE + AROUND]).ljust(PIECE + 2 * AROUND, "\0"))
            owner.append(i)
    codes = np.array([[min(ord(c), 127) for c in p] for p in pieces], dtype=np.uint8)
    owner = np.array(owner, dtype=np.int64)
    return codes.reshape(-1, PIECE + 2 * AROUND), owner, judge[owner]


def _forward(net: dict[str, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Score before the logistic function, pooled features, where each is found, and the unrolled input."""
    embedded = net["embed"][codes]
    places = codes.shape[1] - WIDTH + 1
    unrolled = np.concatenate([embedded[:, k : k + places] for k in range(WIDTH)], axis=2)
    response = unrolled @ net["filter"] + net["bias"]
    at = response.argmax(axis=1)
    pooled = np.maximum(np.take_along_axis(response, at[:, None], axis=1)[:, 0], 0)
    return pooled @ net["out"] + net["shift"], pooled, at, unrolled


def stacked(codes: pd.Series) -> np.ndarray:
    """The character codes of packed pieces, one row each."""
    return np.frombuffer(b"".join(map(bytes, codes)), dtype=np.uint8).reshape(len(codes), -1)


def improved(net: dict, speed: dict, codes: np.ndarray, labels: np.ndarray, epoch: int, batch: int = 64) -> tuple[dict, dict]:
    """The network and its momentum after one epoch of stochastic gradient descent over the examples."""
    order = np.random.default_rng(epoch).permutation(len(codes))
    for start in range(0, len(order), batch):
        rows = order[start : start + batch]
        score, pooled, at, unrolled = _forward(net, codes[rows])
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows]) / len(rows)
        back = error[:, None] * net["out"] * (pooled > 0)
        inputs = np.take_along_axis(unrolled, at[:, :, None], axis=1)  # row, filter, unrolled characters
        grads = {
            "out": pooled.T @ error,
            "shift": error.sum(keepdims=True),
            "bias": back.sum(axis=0),
            "filter": np.einsum("nf,nfi->if", back, inputs),
            "embed": np.zeros_like(net["embed"]),
        }
        to_input = (back[:, :, None] * net["filter"].T).reshape(len(rows), FILTERS, WIDTH, EMBEDDED)
        seen = codes[rows][np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(WIDTH)]
        np.add.at(grads["embed"], seen, to_input)
        speed = {k: 0.9 * speed[k] - 0.1 * grads[k] for k in net}
        net = {k: net[k] + speed[k] for k in net}
    return net, speed


def learning_groups(examples: DataFrame) -> DataFrame:
    """Every example (``codes``, ``secret``) with its ``group``.

    Examples of the rarer label are in several groups, so that each group learns from both labels.
    """
    counts = {r.secret: r["count"] for r in examples.groupBy("secret").count().collect()}
    most = max(counts.values())
    groups = min(-(-most // GROUP_EXAMPLES), MAX_GROUPS)
    copies = F.lit(1)
    for secret, n in counts.items():
        copies = F.when(F.col("secret") == secret, min(-(-most // n), groups)).otherwise(copies)
    group = F.pmod(F.xxhash64("codes") % groups + F.col("copy"), F.lit(groups))
    return examples.withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1))).withColumn("group", group)


def train_network(examples: DataFrame, epochs: int = 12) -> dict[str, np.ndarray]:
    """Fit two networks, stacked, to all examples (codes, secret, judge); the same examples give the same networks.

    Each learns from the runs that the other judges. A secret that the patterns miss is an example of an
    ordinary run, so a network that had learnt from it would pass it over.
    """
    rng = np.random.default_rng(5)
    net = {
        "embed": rng.normal(0, 0.5, (128, EMBEDDED)),
        "filter": rng.normal(0, 0.2, (WIDTH * EMBEDDED, FILTERS)),
        "bias": np.zeros(FILTERS),
        "out": rng.normal(0, 0.2, FILTERS),
        "shift": np.zeros(1),
    }
    states = [(net, {k: np.zeros_like(v) for k, v in net.items()})] * 2
    dealt = learning_groups(examples).withColumn("learner", 1 - F.col("judge")).repartition("learner", "group").persist()
    for epoch in range(epochs):

        def learn(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values(["codes", "secret"])
            state = improved(*states[key[0]], stacked(frame.codes), frame.secret.to_numpy(float), epoch)
            return pd.DataFrame({"learner": [key[0]], "group": [key[1]], "n": [len(frame)], "state": [pickle.dumps(state)]})

        # Some kilobytes per group.
        found = dealt.groupBy("learner", "group").applyInPandas(learn, "learner long, group long, n long, state binary")
        for k, mine in found.toPandas().sort_values("group").groupby("learner"):
            each = [pickle.loads(b) for b in mine.state]
            states[k] = tuple({name: np.average([e[i][name] for e in each], axis=0, weights=mine.n) for name in net} for i in (0, 1))
    dealt.unpersist()
    return {name: np.stack([state[0][name] for state in states]).astype(np.float32) for name in net}


def scores(nets: dict[str, np.ndarray], codes: np.ndarray, owner: np.ndarray, judge: np.ndarray, runs: int) -> np.ndarray:
    """Score of each run: that of its most suspicious piece, by the network that did not learn from it."""
    out = np.full(runs, -np.inf)
    for k in (0, 1):
        net, mine = {name: v[k] for name, v in nets.items()}, np.flatnonzero(judge == k)
        for start in range(0, len(mine), 512):
            rows = mine[start : start + 512]
            np.maximum.at(out, owner[rows], _forward(net, codes[rows])[0])
    return out


def fit_network(docs: DataFrame) -> tuple[dict[str, np.ndarray] | None, float]:
    """The network and its threshold, learnt from the patterns' findings in all texts.

    With under 20 distinct findings, or other candidates, there is too little to learn from, and no network.
    """

    def examples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame.text.dropna():
                runs, known = candidates(text, base_spans(text))
                for i, (start, end) in enumerate(runs):
                    # Also the run alone, so that the network doesn't lean on the surroundings.
                    for codes, _, judge in (encoded(text, [(start, end)]), encoded(text[start:end], [(0, end - start)])):
                        rows += [(piece.tobytes(), int(known[i]), int(j)) for piece, j in zip(codes, judge)]
            yield pd.DataFrame(rows, columns=["codes", "secret", "judge"])

    pieces = docs.select("text").mapInPandas(examples, "codes binary, secret int, judge int")
    found = saved(pieces.distinct(), "secret-examples")
    labels = {r.secret: r["count"] for r in found.groupBy("secret").count().collect()}
    if min(labels.get(0, 0), labels.get(1, 0)) < 20:
        return None, np.inf
    net = train_network(found)

    def judged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            score = scores(net, stacked(frame.codes), np.arange(len(frame)), frame.judge.to_numpy(), len(frame))
            # Rounded down, so that few values are told apart however many findings there are.
            yield pd.DataFrame({"score": np.floor(score * 1000.0) / 1000.0})

    # The highest threshold that still catches enough findings.
    cut = F.expr(f"percentile_disc({1 - MIN_RECALL:.6f}) WITHIN GROUP (ORDER BY score)")
    known = found.where("secret = 1").select("codes", "judge")
    return net, float(known.mapInPandas(judged, "score double").agg(cut).first()[0])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Findings in every whole text: counts by pattern, a digest of the patterns' spans, and all spans.

    Spans are kind:start:end in characters, end exclusive. The network only adds
    spans, of kind ``model``. Null texts count as empty; equal texts give equal
    findings.
    """
    net, threshold = fit_network(docs)

    def scanned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame.text:
                text = text or ""
                base = base_spans(text)
                runs, known = candidates(text, base)
                runs = [r for r, k in zip(runs, known) if not k]
                spans = base
                if net and runs:
                    judged = scores(net, *encoded(text, runs), len(runs))
                    added = [(start, end, "model") for (start, end), s in zip(runs, judged) if s >= threshold]
                    spans = sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))
                counts = [sum(s[2] == kind for s in base) for kind in KINDS[:3]]
                rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            out.insert(0, "doc_id", frame.doc_id.to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scanned, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
