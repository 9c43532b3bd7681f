"""The conversation trie against a version that keeps all prefixes in Python. All turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

from shelfcast.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(rows, silent=()):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    paths = {c: tuple((t[3], t[5]) for t in sorted(v)) for c, v in turns.items()} | {c: () for c in silent}
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return sorted(
        (
            convs[0], len(path), members[path[:-1]][0] if path else -1, len(convs), children[path], leaves[path], saved[path],
            hashlib.sha256(",".join(str(c) for c in convs if paths[c] == path).encode()).hexdigest(),
        )
        for path, convs in members.items()
    )


def found(spark, rows, silent=None):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    conversations = None if silent is None else spark.createDataFrame([(c,) for c in silent], "conv_id long")
    return sorted(tuple(-1 if v is None else v for v in r) for r in conversation_trie(turns, conversations).collect())


def test_random_conversations_with_shared_openings(spark):
    rng = random.Random(4)
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 5, 9])):
            rows.append((conv, turn, rng.choice(["user", "assistant"]) if turn > 1 else "user", "x" * rng.randint(1, 2), 0))
    assert found(spark, rows) == expected(rows)


def test_long_chains_and_caterpillars(spark):
    """One conversation of 300 turns, and others that leave it after every tenth turn."""
    rows = [(0, t, "user", f"turn {t}", 0) for t in range(300)]
    for conv, stop in enumerate(range(10, 300, 10), start=1):
        rows += [(conv, t, "user", f"turn {t}", 0) for t in range(stop)] + [(conv, stop, "user", f"left by {conv}", 0)]
    assert found(spark, rows) == expected(rows)


def test_odd_turns(spark):
    rows = [
        (1, None, None, "first", 9), (1, 3, "user", None, 9), (1, 3, "user", None, 9), (2, 0, "", "first", 9), (2, 1, "user", "", 9),
        (None, 0, "user", "nobody's", 9), (7, 0, None, None, 9), (8, 0, "user", "y" * 100_000, 9),
    ]
    assert found(spark, rows, silent=[4, 7]) == expected(rows, silent=[4])
    assert found(spark, rows[5:6]) == [] and len(found(spark, rows[5:6], silent=[3, 4])) == 1
