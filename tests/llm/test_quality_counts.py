"""The counts of the quality rules against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from starmart.llm import quality, queries
from starmart.llm.tables import read_table
from tables import tables_dir


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    common = sum(any(windows[tuple(words[s:s + 3])] > 1 for s in range(max(0, i - 2), min(i, len(words) - 3) + 1)) for i in range(len(words)))
    failed = len(words) < 50 or 100 * common > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, common, failed


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_of_whole_tables(spark, folder):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, tables_dir(folder), "documents").select("doc_id", "text").collect()}
    found = queries.document_quality(spark, tables_dir(folder)).collect()
    assert {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in found} == {i: counts(t) for i, t in texts.items()}
    assert not any(r["kept"] and r["base_failed"] for r in found)


def test_odd_rows(spark):
    texts = [None, "", " \n\n", "a b c a b c", "a b c\na b c\n a b c", "one\r\none\r\n", "\U0001f600 #|" * 3, "x " * 20_000, "same line\n" * 80]
    docs = spark.createDataFrame([(None if i == 1 else i, t, "xx", "clash") for i, t in enumerate(texts)] * 2, "doc_id long, text string, lang string, kept string")
    found = quality.judge(docs, quality.language_references(docs)).collect()
    assert sorted(tuple(r[c] for c in COLUMNS) for r in found) == sorted([counts(t) for t in texts] * 2)
    assert quality.judge(docs.limit(0), quality.language_references(docs.limit(0))).count() == 0
