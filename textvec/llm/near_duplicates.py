"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature is ``CHUNKS`` chunks of ``WIDTH`` symbols of 16 bits. Two signatures
that differ in fewer than ``CHUNKS * (ERRORS + 1)`` symbols must agree on one
chunk but for ``ERRORS`` symbols, so each chunk is filed under every choice of
symbols to leave out, and documents that share such a key are candidates. All
pairs under that distance share a key; of pairs whose similarity is just 0.8,
three in a thousand are over it, of more similar ones far fewer. Links are
confirmed on the full shingle sets.
Documents with equal sets are one node.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textvec.llm.links import linked_nodes, shared_keys
from textvec.llm.shingles import MIX, mixed, shingle_hashes, smallest_hashes, word_hashes
from textvec.session import materialize

CHUNKS, WIDTH, ERRORS = 8, 5, 1
MOST_DIFFERENT = CHUNKS * (ERRORS + 1) - 1


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """For each signature, a key for every chunk and choice of ``ERRORS`` symbols left out."""
    kept = list(combinations(range(WIDTH), WIDTH - ERRORS))
    keys = np.empty((len(symbols), CHUNKS * len(kept)), dtype=np.uint64)
    for chunk in range(CHUNKS):
        for i, places in enumerate(kept):
            key = np.full(len(symbols), chunk * len(kept) + i + 1, dtype=np.uint64)
            for place in places:
                key = key * MIX + symbols[:, chunk * WIDTH + place]
            keys[:, chunk * len(kept) + i] = mixed(key)
    return keys


def text_sets(docs: DataFrame, size: int, id_col: str, text_col: str, full: bool) -> DataFrame:
    """Rows (id, n_shingles, digest) of every text's set of shingles, with its
    signature and keys, or with the whole set if ``full``. The digest of an empty set is null."""

    def measure(batches):
        import pyarrow as pa
        from xxhash import xxh3_128_digest

        def rows(ids, sets):
            sizes = np.array([len(s) for s in sets])
            columns = [ids, pa.array(sizes), pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())]
            if full:
                flat, each = np.concatenate(sets).view(np.int64), sizes
                return pa.RecordBatch.from_arrays([*columns, lists(flat, each)], names=["id", "n_shingles", "digest", "shingles"])
            filled = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[filled]
            symbols = np.zeros((len(sets), CHUNKS * WIDTH), dtype=np.uint64)
            if len(filled):
                symbols[filled] = smallest_hashes(np.concatenate(sets), starts, CHUNKS * WIDTH) >> np.uint64(48)
            packed = symbols.astype(np.uint16).view(np.int64)
            keys = chunk_keys(symbols).view(np.int64)
            wide = lambda a: lists(np.ascontiguousarray(a).ravel(), np.full(len(a), a.shape[1]))
            return pa.RecordBatch.from_arrays([*columns, wide(packed), wide(keys)], names=["id", "n_shingles", "digest", "signature", "keys"])

        def lists(flat, each):
            return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(each)], pa.int32()), pa.array(flat))

        for batch in batches:
            sets, first, total = [], 0, 0
            for row, value in enumerate(batch.column(1)):
                sets.append(np.unique(shingle_hashes(word_hashes(value.as_py()), size)))
                total += len(sets[-1])
                if total > (300_000 if full else 40_000):  # hashing stays in the processor's cache
                    yield rows(batch.column(0).slice(first, len(sets)), sets)
                    sets, first, total = [], row + 1, 0
            if sets:
                yield rows(batch.column(0).slice(first), sets)

    longs = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)]).add("n_shingles", T.LongType()).add("digest", T.BinaryType())
    schema = schema.add("shingles", longs) if full else schema.add("signature", longs).add("keys", longs)
    return docs.select(id_col, text_col).mapInArrow(measure, schema)


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id`` (the smallest id
    among the documents reachable by links) and ``kept`` (the id is that one).

    Two documents are linked when their sets of distinct ``size``-word shingles
    share ``percent`` of their union; a shorter text is one shingle. Null, empty
    and blank texts have none, are linked with nothing and stay. A row without an
    id stays only if no document with an id is in its component. Repeated rows are
    in one component.
    """
    texts = materialize(text_sets(docs, size, id_col, text_col, full=False).withColumn("row", F.monotonically_increasing_id()), "signatures")
    nodes = materialize(
        texts.filter("digest is not null").groupBy("digest")
        .agg(F.min("row").alias("node"), F.min_by("id", "row").alias("id"), F.first("signature").alias("signature"), F.first("keys").alias("keys")),
        "distinct_sets",
    )

    def sets_of(known: DataFrame) -> DataFrame:
        wanted = materialize(nodes.join(known, "node", "left_semi").select("node", "digest", F.col("id").alias("_id")), "wanted")
        chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        chosen = chosen.join(wanted.select("_id").distinct(), F.col("id").eqNullSafe(F.col("_id")), "left_semi")
        found = text_sets(chosen, size, "id", "text", full=True).groupBy("digest").agg(F.first("shingles").alias("shingles"))
        return found.join(wanted.select("digest", "node"), "digest").select("node", "shingles")

    filed = shared_keys(nodes.select("node", F.explode("keys").alias("key"))).join(nodes.select("node", "signature"), "node")
    labels = linked_nodes(materialize(filed, "shared_keys"), sets_of, percent, CHUNKS * WIDTH // 4, 16, MOST_DIFFERENT, chunk_keys)
    classes = nodes.select("digest", F.col("node").alias("component"))
    if labels is not None:
        classes = nodes.select("digest", "node").join(labels, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    member = materialize(texts.select("row", "id", "n_shingles", "digest").join(classes, "digest", "left"), "members")
    smallest = member.filter("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    joined = member.join(smallest, "component", "left")
    component_id = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("smallest"))
    return joined.select(
        F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )
