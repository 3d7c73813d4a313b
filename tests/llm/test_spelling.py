"""Spelling groups against edit distances worked out pair by pair."""

import random
import re
from collections import Counter

import pytest

from textvec.llm.spelling import Acceptor, spelling_groups

LOWER = {c: c + 32 for c in range(65, 91)}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups(texts, shortest, least, factor):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= shortest)
    n = {w: k for w, k in n.items() if k >= least}
    near = {w: [v for v in n if len(v) - len(w) in (-1, 0, 1) and one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in form.items() if n[v] >= factor * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def rows_of(found):
    return sorted(map(tuple, found.collect()))


def test_pairs_of_an_acceptor():
    random.seed(3)
    for _ in range(300):
        words = sorted({"".join(random.choice("ab") for _ in range(random.randint(1, 7))) for _ in range(random.randint(1, 25))})
        acceptor = Acceptor()
        got = sorted(tuple(sorted((words[i], words[j]))) for i, j in acceptor.near[acceptor.add(words)])
        assert got == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


@pytest.mark.parametrize("shortest, factor", [(3, 2), (6, 5)])
def test_groups(spark, shortest, factor):
    random.seed(5)
    words = ["".join(random.choice("abcé") for _ in range(random.randint(3, 8))) for _ in range(400)]
    texts = [" ".join(random.choices(words, [1 / (k + 1) for k in range(len(words))], k=600)).upper() for _ in range(12)]
    texts += [None, "", "x" * 50_000 + " 日本 Straße STRASSE", "letter Letters lettér, " * 3 + "letter " * 90 + "letterz " * 7 + "letteriz " * 1]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    assert rows_of(spelling_groups(docs, shortest, 2, factor)) == groups(texts, shortest, 2, factor)


def test_forms_lead_on(spark):
    text = "wordaaaa " * 1 + "wordaaab " * 6 + "wordaabb " * 40 + "wordabbb " * 250 + "wordbbbb " * 1500
    found = {r.word: r.root for r in spelling_groups(spark.createDataFrame([(text,)], "text string"), least=1).collect()}
    assert set(found.values()) == {"wordbbbb"} and len(found) == 5


def test_empty(spark):
    assert spelling_groups(spark.createDataFrame([], "text string")).count() == 0
