"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each document gets a vector of transformed statistics. For every language and
source the minimum-covariance-determinant estimate finds the centre and scatter
of the most concentrated half of its documents, so junk cannot shape the estimate
while it is the smaller part. Concentration steps run from several starts, and the least determinant wins.
The fewer documents a group has, the more its estimate leans on that of its whole language, and this on the
whole corpus. Documents far from the centre by Mahalanobis distance are rejected.

Everything is DataFrame functions. Statistics are kept as whole numbers, so
sums, and with them all verdicts, do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import join_small, saved
from shelfcast.llm.text import let, shingle_hashes, words_of

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Share of a group's documents that the scatter estimate rests on.
CORE_SHARE = 0.5
#: Makes the scatter of the core comparable to that of normal data: CORE_SHARE / P(chi2(7) <= chi2(5) quantile at CORE_SHARE).
CORE_FACTOR = 1.91
#: Squared Mahalanobis distance beyond which a document is rejected: chi2(5) exceeds it once in 100,000.
MAX_DISTANCE = 30.86
#: The estimate of a wider group counts as much as this many documents of a group's own.
PRIOR_DOCUMENTS = 50
CONCENTRATION_STEPS = 5

#: Statistics are stored in units of 1 / SCALE.
SCALE = 64
#: Least standard deviation of each statistic: word length, then four rates per 100 words, all on log scales.
FLOORS = {"x0": 0.12, "x1": 0.5, "x2": 0.5, "x3": 0.5, "x4": 0.6}
DIMS = list(FLOORS)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words which the text has twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda s: F.transform(
                s,
                lambda x, k: F.when(
                    (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"]
                ),
            ),
        )
        starts = F.array_sort(F.filter(twice, lambda i: i.isNotNull()))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct(
                (a["n"] + i + WINDOW_WORDS - F.greatest(i, a["end"])).alias("n"), (i + WINDOW_WORDS).alias("end")
            ),
            lambda a: a["n"],
        )

    return let(
        shingle_hashes(words, WINDOW_WORDS),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document: words, their characters, symbols, repeated lines and words, capitals in a row.

    Null texts count as empty. Other columns than doc_id, text, lang and source are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select("doc_id", "lang", "source", text.alias("text"))
        .select("*", words_of(F.col("text")).alias("words"))
        .select(
            "doc_id",
            "lang",
            "source",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(F.transform("words", lambda w: F.xxhash64(w)), repeated_words).cast("long").alias("n_repeat_words"),
            F.regexp_count("text", F.lit(r"\p{Lu}{2}")).cast("long").alias("n_capitals"),
        )
    )


def with_vectors(stats: DataFrame) -> DataFrame:
    """Add the fixed rules' verdict and the transformed statistics as whole numbers."""
    n = F.greatest("n_words", F.lit(1))
    rates = [F.log1p(100 * F.col(c) / n) for c in ("n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words")]
    # Short texts vary more, so 20 words of the usual length are added to each.
    length = F.log((F.col("word_chars") + 20 * 5.5) / (F.col("n_words") + 20))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return stats.withColumns(
        {"base_failed": failed} | {d: F.round(x * SCALE).cast("long") for d, x in zip(DIMS, [length, *rates])}
    )


P = range(len(DIMS))
PAIRS = [(i, j) for i in P for j in range(i + 1)]
CENTRE = [f"m{i}" for i in P]
SCATTER = [f"s{i}{j}" for i, j in PAIRS]


def _factored(rows: DataFrame) -> DataFrame:
    """Add the inverse Cholesky factor w of the scatter s, and the logarithm of its determinant."""

    def dot(pairs) -> Column:
        return sum((F.col(a) * F.col(b) for a, b in pairs), F.lit(0.0))

    out = rows
    for j in P:  # Cholesky, column by column
        out = out.withColumn(f"l{j}{j}", F.sqrt(F.col(f"s{j}{j}") - dot((f"l{j}{k}", f"l{j}{k}") for k in range(j))))
        for i in range(j + 1, len(DIMS)):
            rest = F.col(f"s{i}{j}") - dot((f"l{i}{k}", f"l{j}{k}") for k in range(j))
            out = out.withColumn(f"l{i}{j}", rest / F.col(f"l{j}{j}"))
    for i in P:  # its inverse, row by row
        for j in range(i + 1):
            rest = F.lit(float(i == j)) - dot((f"l{i}{k}", f"w{k}{j}") for k in range(j, i))
            out = out.withColumn(f"w{i}{j}", rest / F.col(f"l{i}{i}"))
    size = 2 * sum((F.log(f"l{i}{i}") for i in P), F.lit(0.0))
    return out.withColumn("log_det", size).drop(*[f"l{i}{j}" for i, j in PAIRS])


def _floored(i: int, j: int, scatter: Column) -> Column:
    """An entry of the scatter, with the least variance added on the diagonal."""
    return (scatter + F.lit((FLOORS[DIMS[i]] * SCALE) ** 2 if i == j else 0.0)).alias(f"s{i}{j}")


def _moments(factor: float) -> list[Column]:
    """Centre and scatter from n, the sums t and the sums of products q."""
    mean = [F.col(f"t{i}") / F.col("n") for i in P]
    return [mean[i].alias(f"m{i}") for i in P] + [
        _floored(i, j, factor * (F.col(f"q{i}{j}") / F.col("n") - mean[i] * mean[j])) for i, j in PAIRS
    ]


def _sums() -> list[Column]:
    return [
        F.count("*").alias("n"),
        *[F.sum(d).alias(f"t{i}") for i, d in enumerate(DIMS)],
        *[F.sum(F.col(DIMS[i]) * F.col(DIMS[j])).alias(f"q{i}{j}") for i, j in PAIRS],
    ]


def _starts(vectors: DataFrame) -> DataFrame:
    """Three first estimates per group: all its documents, medians with median distances, and medians alone."""
    # The values are small whole numbers, so the percentiles' buffers stay small.
    half = F.lit(0.5)
    first = saved(
        vectors.groupBy("group").agg(*_sums(), *[F.percentile(d, half).alias(f"c{i}") for i, d in enumerate(DIMS)]),
        "group-sums",
    )
    middle = [F.col(f"c{i}").alias(f"m{i}") for i in P]
    spreads = (
        join_small(vectors, first.select("group", *middle), ["group"])
        .groupBy("group", *CENTRE)
        .agg(*[F.percentile(F.abs(F.col(d) - F.col(f"m{i}")), half).alias(d) for i, d in enumerate(DIMS)])
    )
    spread = [_floored(i, j, (1.4826 * F.col(DIMS[i])) ** 2 if i == j else F.lit(0.0)) for i, j in PAIRS]
    alone = [_floored(i, j, F.lit(0.0)) for i, j in PAIRS]
    starts = (
        first.select("group", F.lit(0).alias("start"), *_moments(1.0))
        .union(spreads.select("group", F.lit(1), *CENTRE, *spread))
        .union(first.select("group", F.lit(2), *middle, *alone))
    )
    return saved(_factored(starts), "starts")


def _distance() -> Column:
    """Squared Mahalanobis distance of a row that carries its group's estimate."""
    return sum(
        (sum((F.col(f"w{i}{j}") * (F.col(DIMS[j]) - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0)) ** 2 for i in P),
        F.lit(0.0),
    )


def _concentrated(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """One concentration step: centre and scatter of the closest ``CORE_SHARE`` of each group, for every start.

    Distances fall into narrow bins that carry all sums, so the step is one
    aggregate with partial sums in every task, and no group is gathered. The bin
    at the boundary counts by the fraction of it that the core still needs.
    """
    binned = (
        join_small(vectors, estimates, ["group"])
        .withColumn("bin", F.floor(16 * F.log1p(_distance())))
        .groupBy("group", "start", "bin")
        .agg(*_sums())
    )
    group = Window.partitionBy("group", "start")
    before = F.coalesce(F.sum("n").over(group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = [f"t{i}" for i in P] + [f"q{i}{j}" for i, j in PAIRS]
    needed = CORE_SHARE * F.col("all") - F.col("before")
    whole = F.col("n") <= F.col("needed")
    core = (
        binned.withColumns({"before": before, "all": F.sum("n").over(group)})
        .withColumn("needed", needed)
        .where("needed > 0")
        .groupBy("group", "start")
        # Whole bins add up as whole numbers, in any order; at most one bin is cut.
        .agg(
            F.first("all").alias("documents"),
            (F.first("all") * CORE_SHARE).alias("n"),
            *[
                (
                    F.coalesce(F.sum(F.when(whole, F.col(c))), F.lit(0))
                    + F.coalesce(F.max(F.when(~whole, F.col(c) * F.col("needed") / F.col("n"))), F.lit(0.0))
                ).alias(c)
                for c in sums
            ],
        )
    )
    return saved(_factored(core.select("group", "start", "documents", *_moments(CORE_FACTOR))), "scatter")


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Per group the centre and scatter of its most concentrated half: the least determinant of all starts."""
    estimates = _starts(vectors)
    for _ in range(CONCENTRATION_STEPS):
        estimates = _concentrated(vectors, estimates)
    best = F.min_by(F.struct("documents", *CENTRE, *SCATTER), F.struct("log_det", "start"))
    return estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def _leaning(own: DataFrame, wider: DataFrame) -> DataFrame:
    """Estimates of groups, averaged with those of the wider group that each names in ``within``."""
    share = F.col("documents") / (F.col("documents") + PRIOR_DOCUMENTS)
    values = [*CENTRE, *SCATTER]
    known = wider.select(F.col("group").alias("within"), *[F.col(c).alias(f"wide_{c}") for c in values])
    return own.join(known, "within").select(
        "group", "documents", *[(share * F.col(c) + (1 - share) * F.col(f"wide_{c}")).alias(c) for c in values]
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed`` holds for texts of under ten words or with over a fifth of
    their words in repeated windows. Others are kept unless their statistics lie
    far from those of their language and source. Null texts are empty and fail;
    null languages and sources are groups of their own; an empty table gives an
    empty result; equal rows get equal verdicts.
    """
    key = {"lang_key": F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")), "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))}
    stats = saved(with_vectors(text_statistics(docs)).withColumns(key), "text-statistics")
    corpus, language, own = F.lit("[]"), F.to_json(F.array("lang_key")), F.to_json(F.array("lang_key", "source_key"))
    fit = stats.where(~F.col("base_failed")).select(F.explode(F.array(corpus, language, own)).alias("group"), *DIMS)
    found = saved(robust_estimates(fit), "estimates")
    names = stats.select("lang_key", "source_key").distinct()
    languages = names.select(language.alias("group"), corpus.alias("within")).distinct()
    languages = _leaning(found.join(languages, "group"), found)
    groups = _leaning(found.join(names.select(own.alias("group"), language.alias("within")), "group"), languages)
    estimate = saved(_factored(groups), "quality-groups")
    return (
        join_small(stats.withColumn("group", own), estimate, ["group"], "left")
        .withColumn("distance", F.when(~F.col("base_failed"), _distance()))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(False)).alias("kept"),
            "distance",
        )
    )
