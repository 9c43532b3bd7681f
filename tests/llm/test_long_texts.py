"""Very long texts that regular expressions can be slow on."""

import time

from shelfcast.llm import quality


def test_a_million_blanks_are_counted_in_linear_time(spark):
    rows = [(1, " " * 1_000_000 + "\n\na\r\na\r\n a", "en", "x"), (2, " \n" * 500_000, "en", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    quality.text_statistics(table.limit(0)).collect()
    start = time.monotonic()
    got = {r.doc_id: (r.n_words, r.n_dup_lines) for r in quality.text_statistics(table).collect()}
    assert got == {1: (3, 1), 2: (0, 0)} and time.monotonic() - start < 60
