"""Packing documents into training windows by a histogram of piece lengths.

Documents are encoded, ended with an end token and cut every ``window`` tokens.
The piece lengths' histogram alone decides the plan: combinations of up to
three lengths that fill a window exactly are enumerated, non-negative least
squares finds how often to repeat each, the counts are rounded to what is
there, and the rest is packed greedily. Pieces are then numbered within their
length and take the places the plan holds for that length.
"""

from __future__ import annotations

import base64
import zlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textvec.session import materialize

END_TOKEN = 0
#: How byte-level BPE vocabularies part a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def encoder(ranks: bytes):
    """A byte-level BPE encoder from the lines of a rank file (base64 token, rank)."""
    import tiktoken

    merges = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}
    special = {t: i for t, i in SPECIAL.items() if i not in merges.values()}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)


def token_pieces(docs: DataFrame, ranks_path: str, window: int, id_col: str, text_col: str) -> DataFrame:
    """Rows (id, start, length, ids_crc32, doc_tokens, part, nth): one per piece.
    ``nth`` numbers the pieces of one length within the task ``part``."""
    with open(ranks_path, "rb") as f:
        ranks = f.read()

    def cut(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        bpe, part, seen = encoder(ranks), TaskContext.get().partitionId(), [0] * (window + 1)
        for batch in batches:
            rows, columns = [], [[], [], [], [], []]
            starts, lengths, crcs, totals, nths = columns
            for row, text in enumerate(batch.column(1)):
                ids = np.append(bpe.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_TOKEN).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    n = len(piece)
                    rows.append(row)
                    starts.append(start)
                    lengths.append(n)
                    crcs.append(zlib.crc32(piece.tobytes()))
                    totals.append(len(ids))
                    nths.append(seen[n])
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *[pa.array(c, pa.int64()) for c in columns[:4]],
                 pa.array([part] * len(rows), pa.int64()), pa.array(nths, pa.int64())],
                names=[id_col, "start", "length", "ids_crc32", "doc_tokens", "part", "nth"],
            )

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)])
    for name in ("start", "length", "ids_crc32", "doc_tokens", "part", "nth"):
        schema.add(name, T.LongType())
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def filling_combinations(counts: np.ndarray) -> np.ndarray:
    """Rows of three present lengths (0: none) that fill the window exactly, all of
    them: about a twelfth of the window's square at most."""
    window = len(counts) - 1
    have = counts > 0
    have[0] = True
    a, b = np.nonzero(np.triu(have[:window, None] & have[None, :window]))
    c = window - a - b
    fits = (c >= b) & have[np.maximum(c, 0)]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeat_counts(combos: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the
    lengths used come closest to ``counts`` (multiplicative updates)."""
    target = counts.astype(float)
    target[0] = 0
    goal = target[combos].sum(axis=1)
    x = np.ones(len(combos))
    for _ in range(steps):
        used = np.bincount(combos.ravel(), weights=np.repeat(x, 3), minlength=len(counts))
        used[0] = 0
        x *= goal / np.maximum(used[combos].sum(axis=1), 1e-12)
    return x


def plan_windows(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(piece lengths, repeats) of the windows that hold every counted piece once."""
    window, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []

    def take(lengths: list[int], times: int | None = None) -> None:
        kinds, each = np.unique(lengths, return_counts=True)
        times = int(min((left[kinds] // each).min(), times if times is not None else left.sum()))
        if times > 0:
            left[kinds] -= each * times
            plan.append((tuple(sorted(lengths, reverse=True)), times))

    if left[window]:
        take([window])
    before = None
    while before != left.sum() and len(combos := filling_combinations(left)):  # again for what rounding leaves
        before, repeats = left.sum(), repeat_counts(combos, left)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 0.5:
                break
            take([int(n) for n in combos[i] if n], int(repeats[i] + 0.5))
    while left.any():
        lengths = [int(np.flatnonzero(left)[-1])]
        left[lengths[0]] -= 1
        room = window - lengths[0]
        while room and (there := np.flatnonzero(left[: room + 1])).size:
            halves = there[(room - there >= 0)]
            halves = halves[(left[room - halves] > (room == 2 * halves)) & (halves < room)]
            n = room if left[room] else int(halves[-1]) if halves.size else int(there[-1])
            lengths.append(n)
            left[n] -= 1
            room -= n
        for n in lengths:
            left[n] += 1
        take(lengths)
    return plan


def places_by_length(plan: list[tuple[tuple[int, ...], int]], window: int) -> np.ndarray:
    """Rows (length, first piece, window, offset, pieces a window): where the pieces of each length go."""
    used, base, rows = [0] * (window + 1), 0, []
    for lengths, times in plan:
        offset = 0
        for n in sorted(set(lengths), reverse=True):
            each = lengths.count(n)
            rows.append((n, used[n], base, offset, each))
            used[n] += each * times
            offset += each * n
        base += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame, ranks_path: str, window: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: id, ``start`` and ``length`` in its document's tokens,
    ``ids_crc32``, ``doc_tokens``, and its ``sequence_id`` and ``offset`` there.

    Null and empty texts are one piece that holds the end token. Repeated rows
    are packed one by one. An empty table gives no rows. Only the histogram,
    ``window`` numbers at most, reaches the driver.
    """
    pieces = materialize(token_pieces(docs, ranks_path, window, id_col, text_col), "pieces")
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(window + 1, dtype=np.int64)
    for row in parts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        counts[row["length"]] = row["pieces"]
    places = places_by_length(plan_windows(counts), window)
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens"]

    def seat(batches):
        import pyarrow as pa

        keys = (places[:, 0] << 45) + places[:, 1]
        for batch in batches:
            length, nth = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "nth"))
            _, first, base, offset, each = places[np.searchsorted(keys, (length << 45) + nth, side="right") - 1].T
            turn, among = np.divmod(nth - first, each)
            columns = [*[batch.column(n) for n in names], pa.array(base + turn), pa.array(offset + among * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id", "offset"])

    schema = T.StructType([*[pieces.schema[n] for n in names], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    numbered = pieces.join(firsts, ["length", "part"]).select(*names, (F.col("first") + F.col("nth")).alias("nth"))
    return numbered.mapInArrow(seat, schema)
