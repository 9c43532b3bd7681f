"""Token counts by greedy longest match, in one pass over each word and without building pieces.

The vocabulary is a trie. Each node has a failure link: where matching goes on
once the longest token of the node's text is taken off, and how many tokens that
takes off. A word is then counted in time linear in its length. Words repeat, so
each task remembers the counts of those it has seen.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

#: Marks the end of a word in the trie.
END = "\n"
#: Parts of a word that are matched on their own.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
#: Characters that str.split() takes for white space and tokenizers do not.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
REMEMBERED_WORDS = 500_000

Automaton = tuple[dict[tuple[int, str], int], list[int], list[int]]


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_vocabulary(path: str) -> list[str]:
    """Tokens of a tokenizer's JSON file, in byte letters, word ends marked by ``END``."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    suffix = model.get("end_of_word_suffix") or END
    return [t.removesuffix(suffix) + END * t.endswith(suffix) for t in model["vocab"]]


def longest_match(tokens: Iterable[str]) -> Automaton:
    """Trie edges, failure links (-1: none) and the tokens that following each link takes off."""
    edges: dict[tuple[int, str], int] = {}
    takes = {}
    nodes: list[list[tuple[str, int]]] = [[]]
    for token in [END, *tokens]:
        at = 0
        for letter in token:
            if (at, letter) not in edges:
                edges[at, letter] = len(nodes)
                nodes[at].append((letter, len(nodes)))
                nodes.append([])
            at = edges[at, letter]
        if at:
            takes[at] = int(token != END)  # an end of word that no token includes is free
    fail, taken = [-1] * len(nodes), [0] * len(nodes)
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for letter, node in nodes[parent]:
            queue.append(node)
            if node in takes:
                fail[node], taken[node] = 0, takes[node]
                continue
            at, count = fail[parent], taken[parent]
            while at >= 0 and (at, letter) not in edges:
                at, count = fail[at], count + taken[at]
            if at >= 0:
                fail[node], taken[node] = edges[at, letter], count
    return edges, fail, taken


def count_pieces(automaton: Automaton, word: str) -> int:
    """Tokens of ``word`` by greedy longest match; 1 if the vocabulary cannot spell it."""
    edges, fail, taken = automaton
    at = count = 0
    for letter in word + END:
        while (at, letter) not in edges:
            if fail[at] < 0:
                return 1
            at, count = fail[at], count + taken[at]
        at = edges[at, letter]
    while at:
        if fail[at] < 0:
            return 1
        at, count = fail[at], count + taken[at]
    return count


class WordCounts(dict):
    """Token counts by word between spaces, worked out when first asked for."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton
        self.letters = byte_letters()

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        parts = PARTS.findall(unicodedata.normalize("NFC", word).lower())
        spelled = ("".join(self.letters[b] for b in p.encode("utf-8", "replace")) for p in parts)
        self[word] = count = sum(count_pieces(self.automaton, p) for p in spelled)
        return count

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        odd = any(c in text for c in NOT_SPACE)
        return sum(map(self.__getitem__, filter(None, SPACE.split(text)) if odd else text.split()))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and n_tokens of every whole text, with the tokenizer file ``vocabulary``.

    Null and blank texts have no tokens. Equal rows give equal rows.
    """
    # A vocabulary is a fixed file of some thousand tokens, so it can be broadcast.
    shared = docs.sparkSession.sparkContext.broadcast(longest_match(read_vocabulary(vocabulary)))

    @pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = WordCounts(shared.value)
        for batch in texts:
            yield pd.Series([counts.of_text(t) for t in batch], dtype="int64")

    return docs.select("doc_id", tokens("text").alias("n_tokens"))
