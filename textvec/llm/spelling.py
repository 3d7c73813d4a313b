"""Spelling variants: words of a corpus that differ by one character, grouped under the common form.

The vocabulary is a minimised acceptor: a graph whose paths spell the words, with
equal rests of words stored once. Composed with a transducer that makes exactly one
edit, and with the acceptor again, it accepts the pairs of words one edit apart.

Two such words share their first half or their last half. So the words are dealt by
the state that half of their letters leads to, read forwards and backwards, and each
such initial state's pairs are enumerated on their own.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textvec.session import materialize

#: In Latin-1: A to Z lower-cased; letters and all characters from À on kept; the rest made spaces.
WORD_BYTES = bytes(b if b >= 0xC0 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: A worker passes its counts on when it has seen this many different words.
WORDS_AT_ONCE = 500_000
#: An acceptor is given up for a new one after this many states.
STATES_AT_ONCE = 500_000


def word_counts(docs: DataFrame, shortest: int, text_col: str) -> DataFrame:
    """Rows (word, n) of words of at least ``shortest`` characters, several a word."""

    def counted(batches):
        import pyarrow as pa

        def rows(totals):
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in totals], pa.string()), pa.array(list(totals.values()), pa.int64())], names=["word", "n"]
            )

        totals: dict[bytes, int] = {}
        for batch in batches:
            for value in batch.column(0):
                for word, n in Counter((value.as_py() or "").encode("latin-1", "replace").translate(WORD_BYTES).split()).items():
                    if len(word) >= shortest:
                        totals[word] = totals.get(word, 0) + n
                if len(totals) > WORDS_AT_ONCE:
                    yield rows(totals)
                    totals.clear()
        yield rows(totals)

    return docs.select(text_col).mapInArrow(counted, "word string, n long")


class Acceptor:
    """A minimised acyclic acceptor. A state is its arcs in the order of their letters;
    the arc without a letter ends a word. Equal states are one, so a state stands for
    all words that its paths spell, numbered in their order."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.arcs: list[tuple] = []  # of each state: (letter, state, how many words the arcs before it spell)
        self.sizes: list[int] = []  # how many words each state spells
        self.near: list[list[tuple[int, int]]] = []  # the pairs of a state's words that are one edit apart

    def state(self, arcs: tuple) -> int:
        number = self.numbers.get(arcs)
        if number is None:
            number = self.numbers[arcs] = len(self.arcs)
            counted, size = [], 0
            for letter, to in arcs:
                counted.append((letter, to, size))
                size += self.sizes[to] if letter else 1
            self.arcs.append(tuple(counted))
            self.sizes.append(size)
            self.near.append(self.one_edit(number) if size > 1 else [])
        return number

    def add(self, words: list[str]) -> int:
        """The initial state for these different words, which must be in order."""
        opened: list[list] = [[]]
        before = ""

        def close(depth: int) -> None:
            while len(opened) - 1 > depth:
                number = self.state(tuple(opened.pop()))
                opened[-1].append((before[len(opened) - 1], number))

        for word in words:
            same = 0
            while same < len(before) and same < len(word) and before[same] == word[same]:
                same += 1
            close(same)
            opened.extend([] for _ in range(len(word) - same))
            opened[-1].append(("", 0))
            before = word
        close(0)
        return self.state(tuple(opened[0]))

    def alike(self, p: int, q: int, without: str | None = None):
        """Pairs of numbers of the words that both states spell, but for those that begin with ``without``."""
        todo = [(p, q, 0, 0, without)]
        while todo:
            p, q, i, j, without = todo.pop()
            if p == q and without is None:
                yield from zip(range(i, i + self.sizes[p]), range(j, j + self.sizes[p]))
                continue
            others = {letter: (to, before) for letter, to, before in self.arcs[q]}
            for letter, to, before in self.arcs[p]:
                if letter in others and letter != without:
                    other, skipped = others[letter]
                    if letter:
                        todo.append((to, other, i + before, j + skipped, None))
                    else:
                        yield i + before, j + skipped

    def one_edit(self, state: int) -> list[tuple[int, int]]:
        """Composition with the transducer from a state where no edit has been made: copy a
        letter and go on, or replace or delete one and then copy the rest. Insertions are
        deletions seen from the other word. Of equal letters in a row the last is deleted,
        so every pair comes once."""
        found = []
        arcs = [arc for arc in self.arcs[state] if arc[0]]
        for at, (letter, to, before) in enumerate(arcs):
            found += [(i + before, j + before) for i, j in self.near[to]]
            for _, other, skipped in arcs[at + 1 :]:
                found += [(i + before, j + skipped) for i, j in self.alike(to, other)]
            found += [(i + before, j) for i, j in self.alike(to, state, letter)]
        return found


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, near, near_n), both ways, of the words (word, n) one edit apart.

    Of words one edit apart, the longer with ``longest`` characters, half as many are
    equal at the start or at the end. That half is the initial state of a group.
    """
    size = F.length("word")
    dealt = (
        words.withColumn("longest", F.explode(F.array(size, size + 1)))
        .withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("read", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
        .withColumn("half", F.floor(F.col("longest") / 2).cast("int"))
        .select(F.expr("left(read, half)").alias("start"), F.expr("substring(read, half + 1)").alias("rest"), "longest", "backwards", "half", "word", "n")
    )
    group = ["start", "longest", "backwards"]

    def pairs(batches):
        import pyarrow as pa

        acceptor, found = Acceptor(), ([], [], [])

        def enumerate_group(rows):
            nonlocal acceptor
            if len(rows) < 2:
                return
            if len(acceptor.arcs) > STATES_AT_ONCE:
                acceptor = Acceptor()
            _, longest, backwards, half = rows[0][:4]
            for i, j in acceptor.near[acceptor.add([r[4] for r in rows])]:
                (one, n), (other, m) = rows[i][5:], rows[j][5:]
                if max(len(one), len(other)) == longest and not (backwards and one[:half] == other[:half]):
                    found[0].extend((one, other))
                    found[1].extend((other, one))
                    found[2].extend((m, n))

        def table():
            rows = pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(found, (pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])
            for column in found:
                column.clear()
            return rows

        names, held = [*group, "half", "rest", "word", "n"], []
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in names)):
                if held and held[0][:3] != row[:3]:
                    enumerate_group(held)
                    held = []
                    if len(found[0]) > 100_000:
                        yield table()
                held.append(row)
        enumerate_group(held)
        yield table()

    return dealt.repartition(*group).sortWithinPartitions(*group, "rest").mapInArrow(pairs, "word string, near string, near_n long")


def with_root(forms: DataFrame, most: int, factor: int) -> DataFrame:
    """Rows (word, root): where following ``form`` from word to word ends. A form occurs
    ``factor`` times as often, which bounds the way's length; each round doubles the steps."""
    ways = forms.select("word", F.coalesce("form", "word").alias("root"))
    steps = max(1, math.ceil(math.log(max(most, 2), factor)))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        onward = ways.filter("word <> root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = materialize(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return ways


def spelling_groups(
    docs: DataFrame, shortest: int = 6, least: int = 5, factor: int = 5, text_col: str = "text",
) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters (to ÿ) of at least ``shortest`` characters that occur
    at least ``least`` times, A to Z lower-cased. ``n_near`` counts the words one
    inserted, deleted or replaced character away. The most frequent of them (the first
    in code-point order, if several are) is the word's ``form`` if it occurs ``factor``
    times as often as the word; ``root`` is where forms lead in the end, the word
    itself if it has none.

    Null and empty texts have no words; repeated rows count again.
    """
    if factor < 2:
        raise ValueError("a form must be more frequent than its variants")
    counts = word_counts(docs, shortest, text_col).groupBy("word").agg(F.sum("n").alias("n"))
    words = materialize(counts.filter(F.col("n") >= least), "vocabulary")
    # The least of (-n, word) is the most frequent word, the first of several.
    nearest = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    best_n = -F.col("best.rank")
    common = best_n >= factor * F.col("n")
    forms = words.join(nearest, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, best_n).alias("form_n"),
    )
    forms = materialize(forms, "forms")
    most = forms.agg(F.max("n")).first()[0] or 1
    return forms.join(with_root(forms, most, factor), "word").select("word", "form", "root", "n", "n_near", "form_n")
