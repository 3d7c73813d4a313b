"""Quality rules on repetition, from a suffix array over each text's words.

All suffixes of a text are sorted by prefix doubling, many texts at a time.
The longest common prefix of neighbours in that order gives, for every word,
the longest repeated passage that starts there. The union of these spans and
the longest of them are limited.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLANKS = " \t\n\r\x0b\x0c"


@dataclass(frozen=True)
class Limits:
    """A text fails when repeats of at least ``passage`` words cover more than
    ``covered`` of its words, or one repeat is longer than ``longest`` words."""

    passage: int = 8
    covered: float = 0.3
    longest: int = 200


def repeat_lengths(texts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also stand elsewhere in its
    text. ``texts`` numbers the words' texts, in order; ``words`` are equal
    where the words are."""
    n = len(words)
    longest = np.zeros(n, dtype=np.int64)
    if n < 2:
        return longest
    ends = np.searchsorted(texts, texts, side="right")
    _, kinds = np.unique(words, return_inverse=True)
    keys = texts.astype(np.int64) * (kinds.max() + 1) + kinds
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, width = [rank], 1
    size = np.bincount(rank, minlength=n)
    open_ = np.flatnonzero(size[rank] > 1)  # suffixes that are not told apart yet
    while open_.size:
        ahead = open_ + width
        follow = np.where(ahead < ends[open_], rank[np.minimum(ahead, n - 1)] + 1, 0)
        order = np.lexsort((follow, rank[open_]))
        at, group, follow = open_[order], rank[open_][order], follow[order]
        places = np.arange(len(at))
        group_new = np.r_[True, group[1:] != group[:-1]]
        class_new = group_new | np.r_[True, follow[1:] != follow[:-1]]
        group_at = np.maximum.accumulate(np.where(group_new, places, 0))
        class_at = np.maximum.accumulate(np.where(class_new, places, 0))
        rank = rank.copy()
        rank[at] = group + class_at - group_at
        levels.append(rank)
        width *= 2
        classes = np.bincount(np.cumsum(class_new) - 1)
        open_ = at[np.repeat(classes, classes) > 1]
    sorted_ = np.argsort(rank)
    left, right = sorted_[:-1], sorted_[1:]
    same = levels[0][left] == levels[0][right]
    left, right = left[same], right[same]
    common = np.zeros(len(left), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b, step = left + common, right + common, 1 << level
        fits = (a + step <= ends[left]) & (b + step <= ends[right])
        ranks = levels[level]
        common += step * (fits & (ranks[np.minimum(a, n - 1)] == ranks[np.minimum(b, n - 1)]))
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered_words(repeats: np.ndarray, least: int) -> np.ndarray:
    """Marks the words inside repeats of at least ``least`` words."""
    starts = np.flatnonzero(repeats >= least)
    edges = np.zeros(len(repeats) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + repeats[starts], -1)
    return np.cumsum(edges[:-1]) > 0


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def repetition_rules(
    docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text", slice_words: int = 200_000
) -> DataFrame:
    """One row per input row: id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` (in three-word windows found twice or
    more), ``covered_share``, ``longest_repeat`` and the verdict ``repetitive``.

    Null and empty texts have no words and are not repetitive. Texts are handled
    in slices of about ``slice_words`` words; a longer text is a slice of its own.
    """
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def measure(batches):
        import pyarrow as pa
        from xxhash import xxh3_64_intdigest

        def measured(ids, plain, hashes):
            sizes = np.array([len(h) for h in hashes])
            owner, words = np.repeat(np.arange(len(hashes)), sizes), np.concatenate(hashes)
            repeats = repeat_lengths(owner, words)
            count = lambda marks: np.bincount(owner[marks], minlength=len(hashes))
            share = count(covered_words(repeats, limits.passage)) / np.maximum(sizes, 1)
            longest = np.zeros(len(hashes), dtype=np.int64)
            np.maximum.at(longest, owner, repeats)
            columns = [sizes, *np.array(plain, dtype=np.int64).T, count(covered_words(repeats, 3))]
            return pa.RecordBatch.from_arrays(
                [ids, *[pa.array(c.astype(np.int64)) for c in columns], pa.array(share), pa.array(longest),
                 pa.array((share > limits.covered) | (longest > limits.longest))],
                names=[id_col, *fields, "covered_share", "longest_repeat", "repetitive"],
            )

        for batch in batches:
            plain, hashes, size, first = [], [], 0, 0
            for row, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                words = text.encode("utf-8", "surrogatepass").split()
                hashes.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
                chars = len(text) - sum(map(text.count, BLANKS))
                plain.append((chars, sum(map(text.count, "#*$%&|<>")), repeated_lines(text)))
                size += len(words)
                if size >= slice_words:
                    yield measured(batch.column(0).slice(first, row + 1 - first), plain, hashes)
                    plain, hashes, size, first = [], [], 0, row + 1
            if hashes:
                yield measured(batch.column(0).slice(first), plain, hashes)

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)])
    for name in fields:
        schema.add(name, T.LongType())
    schema.add("covered_share", T.DoubleType()).add("longest_repeat", T.LongType()).add("repetitive", T.BooleanType())
    return docs.select(id_col, text_col).mapInArrow(measure, schema)
