"""Lexical search against a plain statement of its scores."""

import math
import re
from collections import Counter

import pytest

from textvec.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
#: Made up for the tests: equal word counts in another order, repeats, nulls and ties.
ROWS = [
    (9, "red fox and blue fox"), (3, "Blue fox, red fox -- and"), (4, "fox"), (5, None), (6, ""), (7, "?! --"), (8, "Ärger 42 fox fox fox"),
    (2, "nothing of that kind"), (10, "fox"), (10, "fox"), (11, "the red red red door and a very long rest of quite other words " * 5),
]
ITEMS = [(1, "red fox fox"), (2, "ärger ÄRGER Ärger 42"), (3, None), (4, "unheard"), (5, "and, AND the"), (1, "red fox fox")]


def ranked(rows, items, top):
    docs = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in rows]
    docs = [(i, c) for i, c in docs if c]
    total, held = sum(c.total() for _, c in docs), Counter(t for _, c in docs for t in c)
    found = []
    for item, text in sorted(set(items), key=str):
        scores = []
        for i, c in docs:
            m = 75 + 25 * c.total() * len(docs) // total
            score = sum(
                n * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, n in Counter(TERM.findall((text or "").translate(LOWER))).items() if t in c
            )
            scores += [(-score, i)] * (score > 0)
        found += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return found


@pytest.mark.parametrize("top, block_items", [(20, 500), (2, 500), (3, 1)])
def test_scores_and_ranks(spark, top, block_items):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in ROWS], "doc_id long, text string, class string, m int").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = lexical_search.search(docs, items, top, block_items=block_items).collect()
    assert sorted(map(tuple, got)) == sorted(ranked(ROWS, ITEMS, top))


def test_terms_beyond_one_table(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 3)
    rows = [(i, " ".join(f"w{(i * k) % 17}" for k in range(1, 12))) for i in range(40)]
    items = [(i, f"w{i} w{i + 3} w{i + 5}") for i in range(12)]
    docs, wanted = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.search(docs, wanted).collect())) == sorted(ranked(rows, items, 20))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(ROWS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(docs.filter("false"), items).count() == 0
    assert lexical_search.search(docs, items.filter("false")).count() == 0
