"""Spelling variant groups against a version that compares all words, and odd rows."""

import random
from collections import Counter

from shelfcast.llm.spelling import group_spellings, letter_runs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    rows = {}
    for word, n in counts.items():
        near = [v for v in counts if one_edit(word, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        rows[word] = [best if best and counts[best] >= 2 * n else None, None, n, len(near)]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {w: (*row, counts[row[0]] if row[0] else None) for w, row in rows.items()}


def grouped(table, **settings):
    return {r.word: tuple(r)[1:] for r in group_spellings(table, **settings).collect()}


def test_against_all_pairs(spark):
    """Few letters and many repeated ones, so that words meet at several positions."""
    rng = random.Random(1)
    counts = Counter()
    while len(counts) < 300:
        counts["".join(rng.choices("ab\u00e9", k=rng.randint(3, 7)))] = rng.randint(2, 60)
    rows = [(w, i) for w, n in counts.items() for i in range(n)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0)], "word string, id int").repartition(5)
    kept = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 3}
    assert grouped(table, min_letters=4) == expected(kept)


def test_letter_runs_of_odd_texts(spark):
    rows = [(1, "Caf\u00e9-CAF\u00c9 x2y"), (2, None), (3, ""), (None, "caf\u00e9"), (5, "1 2 3")]
    got = letter_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.word for r in got) == ["caf\u00c9", "caf\u00e9", "caf\u00e9", "x", "y"]


def test_very_long_words_and_an_empty_table(spark):
    word = "ab" * 30_000
    longer, shifted = word + "a", "b" + word[:-1]
    table = spark.createDataFrame([(w,) for w in [word] * 8 + [longer] * 3 + [shifted] * 3], "word string")
    assert grouped(table) == {
        word: (None, word, 8, 1, None),
        longer: (word, word, 3, 2, 8),  # without its first letter, it is the shifted word
        shifted: (None, shifted, 3, 1, None),
    }
    assert grouped(table.limit(0)) == {}
