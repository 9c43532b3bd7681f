"""Toxicity scores from a classifier that does not react to whom a text mentions.

A logistic model weighs words and word beginnings that labelled toxic texts have
more often. For every labelled text that names a group of people, a copy names
another group instead, and training penalises a change of the score between the
two. So a neutral mention of a group does not raise a text's score, even where
toxic texts mention it more often.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import join_small, saved, smallest_hashes

#: Texts at or above this score are toxic.
TOXIC_SCORE = 0.7
#: The model learns from about this many labelled texts.
TRAINING_TEXTS = 20_000
#: Most features of the model, by strength of their association with toxic texts.
MAX_FEATURES = 1_000
#: Least association (twice the log-likelihood ratio); chance alone reaches it once in ten million.
MIN_ASSOCIATION = 28.0
PREFIXES = (4, 5, 6)

#: Terms for groups of people, one list for each kind of group and language; they are swapped within a list.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["gay", "lesbian", "bisexual", "straight", "transgender"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "african", "european", "american"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["femmes", "hommes", "filles", "garçons"],
    ["musulmans", "chrétiens", "juifs"],
    ["frauen", "männer", "mädchen", "jungen"],
    ["muslime", "christen", "juden"],
    ["mujeres", "hombres", "chicas", "chicos"],
    ["musulmanes", "cristianos", "judíos"],
]
SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}

_WORD = re.compile(r"\w+")


def text_features(text: str | None) -> set[str]:
    """The words of a text and their beginnings (marked by a hyphen); group terms have no beginnings."""
    words = set(_WORD.findall((text or "").lower()))
    plain = words - SWAPS.keys()
    return words.union(*({w[:n] + "-" for w in plain if len(w) > n} for n in PREFIXES))


def _association(toxic: pd.Series, clean: pd.Series, n_toxic: int, n_clean: int) -> pd.Series:
    """Twice the log-likelihood ratio of a feature's counts, for features more frequent in toxic texts."""
    share = (toxic + clean) / (n_toxic + n_clean)
    expected, other = share * n_toxic, share * n_clean
    with np.errstate(divide="ignore", invalid="ignore"):
        g = 2 * (toxic * np.log(toxic / expected) + np.where(clean > 0, clean * np.log(clean / other), 0.0))
    return pd.Series(np.where(toxic > expected, g, 0.0), index=toxic.index)


def choose_features(labelled: DataFrame) -> list[str]:
    """Features that toxic texts have clearly more often, and all group terms."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for frame in frames:
            for text, toxic in zip(frame.text, frame.toxic):
                counts[toxic == 1].update(text_features(text))
        yield pd.DataFrame(
            [(f, n, counts[False][f]) for f, n in counts[True].items()], columns=["feature", "n_toxic", "n_clean"]
        )
        yield pd.DataFrame(
            [(f, 0, n) for f, n in counts[False].items() if f not in counts[True]], columns=["feature", "n_toxic", "n_clean"]
        )

    sizes = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    table = (
        labelled.select("text", "toxic")
        .mapInPandas(counted, "feature string, n_toxic long, n_clean long")
        .groupBy("feature")
        .agg(F.sum("n_toxic").alias("toxic"), F.sum("n_clean").alias("clean"))
        .where(F.col("toxic") / max(1, sizes[0]) > 2 * F.col("clean") / max(1, sizes[1]))
        .where("toxic >= 5")
        .orderBy(F.desc("toxic"), "clean", "feature")
        .limit(20 * MAX_FEATURES)
        .toPandas()
    )
    table["g"] = _association(table.toxic, table.clean, *sizes)
    best = table[table.g >= MIN_ASSOCIATION].sort_values(["g", "feature"], ascending=[False, True])
    return sorted({*best.feature[:MAX_FEATURES], *SWAPS})


def train(
    rows: list[tuple[list[int], int]],
    swapped: list[tuple[list[int], list[int]]],
    features: int,
    fairness: float = 5.0,
    decay: float = 1e-4,
    steps: int = 300,
) -> np.ndarray:
    """Weights and, last, the intercept of the logistic model.

    ``rows`` are feature numbers and label of each text; ``swapped`` are the
    feature numbers lost and gained when a text's group terms are exchanged.
    """
    kinds = Counter((tuple(sorted(f)), y) for f, y in rows)  # equal texts are one weighted row
    x = np.zeros((len(kinds), features + 1), dtype=np.float32)
    for i, (f, _) in enumerate(kinds):
        x[i, list(f)] = 1
    x[:, -1] = 1
    y = np.array([label for _, label in kinds], dtype=np.float32)
    n = np.array(list(kinds.values()), dtype=np.float32) / max(1, len(rows))
    changes = Counter((tuple(sorted(a)), tuple(sorted(b))) for a, b in swapped)
    d = np.zeros((len(changes), features + 1), dtype=np.float32)
    for i, (lost, gained) in enumerate(changes):
        np.add.at(d[i], list(gained), 1)
        np.add.at(d[i], list(lost), -1)
    m = np.array(list(changes.values()), dtype=np.float32) / max(1, len(swapped))
    w, moment, square = (np.zeros(features + 1, dtype=np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (n * (p - y)) + 2 * fairness * d.T @ (m * (d @ w))
        grad[:-1] += np.float32(decay) * w[:-1]
        moment, square = 0.9 * moment + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        w -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def fit_toxicity(labelled: DataFrame) -> tuple[dict[str, float], float]:
    """Feature weights and intercept, learnt from columns text and toxic."""
    features = choose_features(labelled)
    index = {f: i for i, f in enumerate(features)}

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [sorted(index[f] for f in text_features(t) & index.keys()) for t in frame.text]
            yield pd.DataFrame({"found": found, "toxic": frame.toxic})

    # A few numbers for each of a bounded number of texts.
    rows = [(r.found, r.toxic) for r in labelled.select("text", "toxic").mapInPandas(encoded, "found array<int>, toxic int").collect()]
    swapped = []
    for found, _ in rows:
        lost = [i for i in found if features[i] in SWAPS]
        if lost:
            swapped.append((lost, [index[SWAPS[features[i]]] for i in lost]))
    w = train(rows, swapped, len(features))
    return {f: float(w[i]) for f, i in index.items() if abs(w[i]) > 1e-3}, float(w[-1])


def training_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_TEXTS) -> DataFrame:
    """Text and label of about ``rows`` labelled documents outside the held-out third."""
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().where(~held_out())
    chosen = saved(smallest_hashes(usable, ["doc_id"], rows), "toxicity-labels")
    return saved(join_small(docs.select("doc_id", "text"), chosen, ["doc_id"]).select("text", "toxic"), "toxicity-texts")


def held_out() -> Column:
    """Documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def with_scores(docs: DataFrame, model: tuple[dict[str, float], float], column: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to every whole text; empty and null texts get the intercept's."""
    weights, intercept = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = weights.keys()
        sums = np.array([sum(weights[f] for f in sorted(text_features(t) & known)) for t in texts], dtype="float64")
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + intercept, -30, 30))))

    return docs.withColumn(column, score("text"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``TOXIC_SCORE`` on) of every document.

    Without labelled toxic texts all scores are low. Equal texts get equal scores.
    """
    scored = with_scores(docs.select("doc_id", "text"), fit_toxicity(training_texts(docs, labels)))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be toxic, with their own columns."""
    scored = with_scores(docs, fit_toxicity(training_texts(docs, labels)), "__score")
    return scored.where(F.col("__score") < TOXIC_SCORE).select(*docs.columns)
