"""Word for word repeats of a given length, wherever they stand in a text.

Every window of ``passage`` words that stands in several places is found, and
touching windows with the same source are one stretch, so a repeat is reported
from its first to its last word. Line ends and punctuation play no part.

A window's anchor is the smallest hash among its shorter runs of words, so neighbouring
windows mostly share theirs. One row stands for such a span of windows, and only spans
whose anchor occurs again are written. Inside a repeat whole spans are equal; single
windows are compared only where spans with one anchor differ, as at a repeat's ends.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textvec.llm.shingles import MIX, UNSPACED, mixed
from textvec.llm.staging import Staging

#: Bits of the filter of anchors, two for each. A fuller filter lets more windows through, which are then compared in vain.
FILTER_BITS, BLOCK_BITS = 27, 16
CHARS_AT_ONCE = 500_000


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(starts, hashes) of the words between ASCII white space, A to Z lower-cased.
    Where a script has no spaces, each character is a word."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    gap = (codes == 32) | ((codes >= 9) & (codes <= 13))
    first, parted = ~gap, gap.copy()
    if codes.size and codes.max() >= UNSPACED[0][0]:
        single = np.any([(codes >= low) & (codes <= high) for low, high in UNSPACED], axis=0)
        parted |= single
        parted[:-1] |= single[1:]
    first[1:] &= parted[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, starts.astype(np.uint64)
    lower = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
    within = np.arange(len(codes)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(codes)]))
    powers = np.multiply.accumulate(np.full(within.max() + 1, MIX))
    return starts, mixed(np.add.reduceat(np.where(gap, np.uint64(0), (lower + np.uint64(1)) * powers[within]), starts))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, put together from runs of 1, 2, 4, ... words."""
    total, done, run, length, power = np.zeros(len(words) + 1, np.uint64), 0, words, 1, int(MIX)
    while True:
        if size & length:
            n = len(words) - done - length + 1
            total = total[:n] * np.uint64(power) + run[done : done + n]
            done += length
        if done == size:
            return mixed(total)
        run = run[:-length] * np.uint64(power) + run[length:]
        length, power = 2 * length, power * power % 2**64


def smallest_of(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    length = 1
    while 2 * length <= size:
        values, length = np.minimum(values[:-length], values[length:]), 2 * length
    return np.minimum(values[: len(values) - size + length], values[size - length :])


def joined_words(column):
    """(rows, at, starts, nexts, hashes) of many texts at a time: for every word the text's
    row, the word's number in it, where it and the next one start, and its hash."""

    def joined(texts):
        rows, starts, hashes = zip(*[(np.full(len(s), row), s, h) for row, text in texts for s, h in [word_places(text)]])
        sizes = np.array([len(s) for s in starts])
        nexts = np.concatenate([np.r_[s[1:], len(text)] for s, (_, text) in zip(starts, texts) if len(s)] or [np.zeros(0, int)])
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.concatenate(rows), at, np.concatenate(starts), nexts, np.concatenate(hashes)

    texts, chars = [], 0
    for row, value in enumerate(column):
        text = value.as_py()
        if text:
            texts.append((row, text))
            chars += len(text)
        if texts and (chars > CHARS_AT_ONCE or row == len(column) - 1):
            yield joined(texts)
            texts, chars = [], 0


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a stretch of rows equal in all columns begins."""
    return np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)])


class Spans:
    """Spans of neighbouring windows with one anchor, in joined texts. For every window:
    ``rows``, ``at``, ``starts``, ``ends``, ``anchors`` and ``windows`` (hashes); for every
    span its first window ``begin``, its ``size`` and ``whole``, a hash of its windows."""

    def __init__(self, words, passage: int):
        rows, at, starts, nexts, hashes = words
        n, short = max(0, len(rows) - passage + 1), max(1, passage // 3)
        inside = np.flatnonzero(rows[:n] == rows[len(rows) - n :])
        self.rows, self.at, self.starts, self.ends = rows[inside], at[inside], starts[inside], nexts[inside + passage - 1]
        self.begin = self.size = inside
        if len(inside):
            self.anchors = smallest_of(run_hashes(hashes, short), passage - short + 1)[inside]
            self.windows = run_hashes(hashes, passage)[inside]
            self.begin = changes(self.rows, self.anchors)
            self.size = np.diff(np.r_[self.begin, len(inside)])
            order = np.arange(len(inside)) - np.repeat(self.begin, self.size)
            self.whole = mixed(np.add.reduceat(mixed(self.windows + order.astype(np.uint64) * MIX), self.begin))


def anchor_filter(docs: DataFrame, passage: int, text_col: str) -> np.ndarray:
    """Two bits for every anchor, in bytes: whether it occurs more than once, and whether
    its spans differ."""

    def anchors(batches):
        import pyarrow as pa

        for batch in batches:
            for words in joined_words(batch.column(0)):
                spans = Spans(words, passage)
                if len(spans.begin):
                    found, long = spans.anchors[spans.begin], spans.size > passage  # as of one repeated word, which repeats itself
                    cells = np.r_[found, found[long]], np.r_[spans.whole, ~spans.whole[long]]
                    yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in cells], names=["anchor", "whole"])

    def bits(table):
        import pyarrow as pa

        block = np.zeros(2**BLOCK_BITS, bool)
        block[table.column("bit").to_numpy()] = True
        return pa.table({"block": table.column("block")[:1], "bits": pa.array([np.packbits(block).tobytes()], pa.binary())})

    found = docs.select(text_col).mapInArrow(anchors, "anchor long, whole long").groupBy("anchor")
    shared = found.agg(F.count(F.lit(1)).alias("places"), (F.min("whole") < F.max("whole")).alias("differ")).filter("places > 1")
    place = F.shiftleft(F.shiftrightunsigned("anchor", 65 - FILTER_BITS), 1)
    place = F.explode(F.when(F.col("differ"), F.array(place, place + 1)).otherwise(F.array(place)))
    places = shared.select(place.alias("place")).select(
        F.shiftright("place", BLOCK_BITS).alias("block"), F.col("place").bitwiseAND(F.lit(2**BLOCK_BITS - 1)).alias("bit")
    ).distinct()
    known = np.zeros((2 ** (FILTER_BITS - BLOCK_BITS), 2**BLOCK_BITS // 8), np.uint8)
    for row in places.groupBy("block").applyInArrow(bits, "block long, bits binary").collect():
        known[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return known.ravel()


def window_spans(docs: DataFrame, passage: int, id_col: str, text_col: str) -> DataFrame:
    """One row per span of windows with a repeated anchor: id, text (a number for each row
    of ``docs``), at, last (words), start, end (characters), whole (a hash of all its
    windows) and windows, arrays of their start and end (from the span's start, as small
    numbers take less room) and hash, empty if all spans with the anchor are equal."""
    known = anchor_filter(docs, passage, text_col)

    def cut(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        before = TaskContext.get().partitionId() << 33
        ints = lambda c: pa.array(c, pa.int32())
        for batch in batches:
            for words in joined_words(batch.column(1)):
                spans = Spans(words, passage)
                if not len(spans.begin):
                    continue
                place = spans.anchors[spans.begin] >> np.uint64(65 - FILTER_BITS)
                pair = known[place >> np.uint64(2)] << (2 * (place & np.uint64(3))).astype(np.uint8)
                again, differ = pair & 128 > 0, pair & 64 > 0
                if not again.any():
                    continue
                begin, size = spans.begin[again], spans.size[again]
                last, rows = begin + size - 1, spans.rows[begin]
                single = np.repeat(again & differ, spans.size)
                first = np.repeat(spans.starts[spans.begin], spans.size)[single]
                cells = [ints(spans.starts[single] - first), ints(spans.ends[single] - first), pa.array(spans.windows[single].view(np.int64))]
                offsets = ints(np.r_[0, np.cumsum(np.where(differ[again], size, 0))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(before + rows), ints(spans.at[begin]), ints(spans.at[last] + passage),
                     ints(spans.starts[begin]), ints(spans.ends[last]), pa.array(spans.whole[again].view(np.int64)),
                     pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, cell) for cell in cells], names=["start", "end", "window"])],
                    names=["id", "text", "at", "last", "start", "end", "whole", "windows"],
                )
            before += batch.num_rows

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("text", T.LongType())])
    for name in ("at", "last", "start", "end"):
        schema.add(name, T.IntegerType())
    cells = T.StructType([T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("start", "end")]).add("window", T.ArrayType(T.LongType()))
    return docs.select(id_col, text_col).mapInArrow(cut, schema.add("whole", T.LongType()).add("windows", cells))


def with_source(rows: DataFrame, key: str, passage: int, counted: str) -> DataFrame:
    """The rows with ``source``, the first place of their ``key``; null for that place
    itself, for what begins within ``passage`` words of it and for what stands in one place only.

    The rows are shuffled once. For the grouping and the join to read the same shuffle, both
    must read the same rows and columns: keys are never null, and places are counted by the
    column that the grouping does not need otherwise (``counted``, never null)."""
    rows = rows.filter(F.col(key).isNotNull()).repartition(key)
    sources = rows.groupBy(key).agg(F.min(F.struct("id", "start", "text", "at", "last", "end")).alias("source"), F.count(counted).alias("places"))
    later = (F.col("text") != F.col("source.text")) | (F.col("at") >= F.col("source.at") + passage)
    return rows.join(sources.filter("places > 1").drop("places"), key, "left").withColumn("source", F.when(later, F.col("source")))


def verbatim_repeats(docs: DataFrame, passage: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per stretch of at least ``passage`` words that stands in several places:
    id, ``start``, ``end``, ``words``, ``component_id``, ``keep_id`` and ``kept``.

    Each later stretch is a copy of the kept one of its component. The first place is
    the one with the smallest id, then the smallest start. Stretches can overlap where
    a text repeats parts of several others. What a text repeats of itself without a
    break, as one phrase many times over, is one stretch.
    """
    staging = Staging(docs.sparkSession)
    found = staging.write(window_spans(docs, passage, id_col, text_col), "window_spans")
    # Of equal spans one is enough to find where else its windows stand.
    spans = with_source(found, "whole", passage, "windows").withColumn("windows", F.when(F.col("source").isNull(), F.col("windows"))).drop("whole")
    spans = staging.write(spans, "spans", done=["window_spans"])
    windows = spans.filter("source is null").select("id", "text", "at", "start", F.posexplode(F.arrays_zip("windows.start", "windows.end", "windows.window")).alias("nth", "w"))
    windows = windows.select(
        "id", "text", (F.col("at") + F.col("nth")).alias("at"), (F.col("at") + F.col("nth") + passage).alias("last"),
        (F.col("start") + F.col("w.start")).alias("start"), (F.col("start") + F.col("w.end")).alias("end"), "w.window",
    )
    names = ["id", "text", "at", "last", "start", "end", "source"]
    copies = spans.select(names).union(with_source(windows, "window", passage, "window").select(names)).filter("source is not null")
    own = F.col("text") == F.col("source.text")
    copies = copies.withColumn("shift", F.when(own, 0).otherwise(F.col("at") - F.col("source.at"))).withColumn("from", F.col("source.text"))
    order = Window.partitionBy("text", "from", "shift").orderBy("at", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("at") > reached, F.lit(True)).cast("int")
    before = lambda place, limit: F.when(F.col("text") == F.col("from"), F.least(place, limit)).otherwise(place)
    stretches = (
        copies.withColumn("begins", begins).withColumn("nth", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("text", "from", "shift", "nth").agg(
            F.first("id").alias("id"), F.min("start").alias("start"), F.max("end").alias("end"), F.min("at").alias("at"), F.max("last").alias("last"),
            F.first("source.id").alias("keep_id"), F.min("source.start").alias("first_start"), F.max("source.end").alias("first_end"),
            F.min("source.at").alias("first_at"), F.max("source.last").alias("first_last"),
        )
        .withColumn("words", F.col("last") - F.col("at"))
        .withColumn("first_end", before(F.col("first_end"), F.col("start")))
        .withColumn("first_words", before(F.col("first_last"), F.col("at")) - F.col("first_at"))
        .withColumn("component_id", F.xxhash64("from", "first_start", "first_end"))
        .select("id", "start", "end", "words", "component_id", "keep_id", "first_start", "first_end", "first_words")
    )
    stretches = staging.write(stretches, "stretches", done=["spans"])
    kept = stretches.groupBy("component_id").agg(*[F.first(c).alias(c) for c in ("keep_id", "first_start", "first_end", "first_words")])
    return stretches.select(F.col("id").alias(id_col), "start", "end", "words", "component_id", "keep_id", F.lit(False).alias("kept")).union(
        kept.select("keep_id", "first_start", "first_end", "first_words", "component_id", "keep_id", F.lit(True))
    )
