"""Substring deduplication: passages that repeat, also with small edits, across documents.

Texts are cut into paragraphs at places their own words choose, whatever the line ends
and punctuation: where the hash of a short run of words is the smallest far and wide. A
passage copied into other text so gives the same paragraphs again. Equal paragraphs are
one node. Nodes that share a MinHash band are candidates, confirmed by exact Jaccard
similarity, and removals are clustered by connected components: of each component the
first occurrence stays.

At its ends a copied passage shares a paragraph with the text around it. Word for word
repeats are therefore also followed to their first and last word (``textvec.llm.verbatim``).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textvec.llm.links import linked_nodes, shared_keys
from textvec.llm.shingles import MIX, mixed, smallest_hashes
from textvec.llm.staging import Staging
from textvec.llm.verbatim import changes, joined_words, run_hashes, smallest_of, verbatim_repeats

#: Paragraphs are chosen over this many passages to each side. In shorter ones a single edit leaves less than 80 % in common.
REACH = 2
ROWS_IN_BAND = 2
SYMBOLS = 16


def bands_for(similarity: float, recall: float) -> int:
    """How many bands find a pair of that similarity with that recall."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity**ROWS_IN_BAND)))


def paragraph_starts(rows: np.ndarray, runs: np.ndarray, whole: np.ndarray, reach: int) -> np.ndarray:
    """The first word of every paragraph in joined texts: each text's first word, and where
    the hash in ``runs`` is the smallest among the ``reach`` ones before and after it in
    its text. Only runs that are ``whole`` lie in one text. Of equal hashes only the first
    one counts, so a text that repeats one phrase is not cut."""
    texts = changes(rows)
    number = np.repeat(np.arange(1, len(texts) + 1), np.diff(np.r_[texts, len(rows)]))[: len(runs)]
    place = np.arange(len(runs)) + number * reach  # a gap between texts keeps them apart
    padded = np.full(len(rows) + (len(texts) + 1) * reach, np.iinfo(np.uint64).max)
    padded[place[whole]] = runs[whole]
    least = smallest_of(padded, reach)
    chosen = whole & (runs < least[place - reach]) & (runs <= least[place + 1])
    return np.union1d(texts, np.flatnonzero(chosen))


def paragraph_rows(docs: DataFrame, size: int, bands: int, passage: int, id_col: str, text_col: str, full: bool = False) -> DataFrame:
    """One row per paragraph of at least ``passage`` words: id, start, end, words, node (a
    hash of its words), signature and keys, or with ``full`` only node and shingles."""

    def cut(batches):
        import pyarrow as pa

        def lists(flat, each):
            return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(each)], pa.int32()), pa.array(flat.view(np.int64)))

        for batch in batches:
            for rows, _, starts, nexts, hashes in joined_words(batch.column(1)):
                if len(rows) < max(size, passage):
                    continue
                runs = run_hashes(hashes, size)
                begin = paragraph_starts(rows, runs, rows[: len(runs)] == rows[size - 1 :], REACH * passage)
                words = np.diff(np.r_[begin, len(rows)])
                begin, words = begin[words >= max(size, passage)], words[words >= max(size, passage)]
                if not len(begin):
                    continue
                each = words - size + 1
                first = np.cumsum(each) - each
                order = np.arange(each.sum()) - np.repeat(first, each)
                shingles = runs[np.repeat(begin, each) + order]
                node = pa.array(mixed(np.add.reduceat(mixed(shingles + order.astype(np.uint64) * MIX), first)).view(np.int64))
                if full:
                    which = np.repeat(np.arange(len(each)), each)
                    by_set = np.lexsort((shingles, which))
                    distinct = by_set[changes(which[by_set], shingles[by_set])]
                    yield pa.RecordBatch.from_arrays([node, lists(shingles[distinct], np.bincount(which[distinct]))], names=["node", "shingles"])
                    continue
                least = smallest_hashes(shingles, first, max(SYMBOLS, bands * ROWS_IN_BAND))
                signature = np.ascontiguousarray(least[:, :SYMBOLS] >> np.uint64(56)).astype(np.uint8).view(np.uint64)
                keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(each), 1))
                for i in range(ROWS_IN_BAND):
                    keys = keys * MIX + least[:, i * bands : (i + 1) * bands]
                wide = lambda a: lists(np.ascontiguousarray(a).ravel(), np.full(len(a), a.shape[1]))
                places = [pa.array(c, pa.int32()) for c in (starts[begin], nexts[begin + words - 1], words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows[begin])), *places, node, wide(signature), wide(mixed(keys))],
                    names=["id", "start", "end", "words", "node", "signature", "keys"],
                )

    longs = T.ArrayType(T.LongType())
    if full:
        schema = T.StructType().add("node", T.LongType()).add("shingles", longs)
    else:
        schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)])
        for name in ("start", "end", "words"):
            schema.add(name, T.IntegerType())
        schema = schema.add("node", T.LongType()).add("signature", longs).add("keys", longs)
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def shared_bands(rows: DataFrame, bands: int, staging: Staging) -> DataFrame:
    """Rows (key, node, signature) for the keys that different paragraphs share."""
    keys = [f"key{i}" for i in range(bands)]
    nodes = rows.groupBy("node").agg(*[F.max(F.col("keys")[i]).alias(k) for i, k in enumerate(keys)])  # copies share their keys
    filed = staging.write(shared_keys(nodes.select("node", F.explode(F.array(*keys)).alias("key"))), "shared_keys")
    known = staging.write(filed.select("node").distinct(), "shared_nodes")
    signatures = (
        rows.join(known, "node", "left_semi").groupBy("node")
        .agg(*[F.max(F.col("signature")[i]).alias(f"part{i}") for i in range(SYMBOLS // 8)])
        .select("node", F.array(*[f"part{i}" for i in range(SYMBOLS // 8)]).alias("signature"))
    )
    return filed.join(signatures, "node")


def repeated_paragraphs(
    docs: DataFrame, size: int = 5, percent: int = 80, passage: int = 25, recall: float = 0.98,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per paragraph or word for word stretch of at least ``passage`` words that
    stands in several places: id, ``start`` and ``end`` (characters), ``words``,
    ``component_id``, ``keep_id`` (the id where its first occurrence stays) and ``kept``.
    Stretches overlap the paragraphs in them.

    Null and empty texts and texts without repeats give no rows. The first occurrence is
    the one with the smallest id, then the smallest start; repeated rows are copies of
    each other.
    """
    bands, staging = bands_for(percent / 100, recall), Staging(docs.sparkSession)
    rows = paragraph_rows(docs, size, bands, passage, id_col, text_col)
    rows = staging.write(rows.withColumn("row", F.monotonically_increasing_id()), "paragraphs")

    def sets_of(known: DataFrame) -> DataFrame:
        holders = rows.join(known, "node", "left_semi").groupBy("node").agg(F.min("id").alias("_id"))
        holders = staging.write(holders.select("_id").distinct(), "holders")
        chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        chosen = chosen.join(holders, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
        found = paragraph_rows(chosen, size, bands, passage, "id", "text", full=True)
        return found.join(known, "node", "left_semi").groupBy("node").agg(F.first("shingles").alias("shingles"))

    filed = staging.write(shared_bands(rows, bands, staging), "shared_bands", done=["shared_keys", "shared_nodes"])
    labels = linked_nodes(filed, sets_of, percent, SYMBOLS // 8, 8, SYMBOLS // 2)
    equal = rows.groupBy("node").agg(F.count(F.lit(1)).alias("places"))
    classes = equal.filter("places > 1").select("node", F.col("node").alias("component"))
    if labels is not None:
        classes = (
            equal.join(labels, "node", "left").filter("places > 1 or component is not null")
            .select("node", F.coalesce("component", "node").alias("component"))
        )
    repeats = rows.join(classes, "node").select("row", "id", "start", "end", "words", "component")
    repeats = staging.write(repeats, "repeats", done=["paragraphs", "shared_bands"])
    firsts = repeats.groupBy("component").agg(F.min(F.struct("id", "start", "row")).alias("first"))
    similar = repeats.join(firsts, "component").select(
        F.col("id").alias(id_col), "start", "end", "words", F.col("component").alias("component_id"),
        F.col("first.id").alias("keep_id"), (F.col("row") == F.col("first.row")).alias("kept"),
    )
    return similar.union(verbatim_repeats(docs, passage, id_col, text_col))
