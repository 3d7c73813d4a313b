"""Ranked lexical search: the best documents for every item of a query set.

Documents are reduced to the items' vocabulary. Those left with the same terms, as
often, and the same length weight ``m`` score alike for every item, so they form one
class, scored once. A class's members follow in the result by ascending id; as only
``top`` documents of an item are asked for, no class needs more members than that.

Items are handled in blocks of bounded size. A block's terms and weights are all that
is sent to the tasks; the documents are read once for each block.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textvec.session import materialize

#: Lower-cases A to Z and turns what is no term into spaces. Bytes of characters beyond ASCII belong to terms.
_KEPT = (string.digits + string.ascii_lowercase).encode()
TERM_BYTES = bytes(
    b if b > 127 or b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)
#: How many items, and how many different terms of each in total, a block holds on average.
BLOCK_ITEMS, BLOCK_TERMS = 500, 50_000
#: How many classes and terms are multiplied at a time.
ROWS_AT_ONCE, TERMS_AT_ONCE = 512, 4096


def term_counts(text: str | None) -> Counter:
    """How often each term (in UTF-8) occurs in a text."""
    return Counter((text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split())


def item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Rows (item, terms, counts, part) of the items with at least one term. Rows of one
    id are one item: equal texts count once, different ones together."""

    def counted(batches):
        import pyarrow as pa

        for batch in batches:
            found = [term_counts(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list(c) for c in found], pa.list_(pa.binary())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))],
                names=["item", "terms", "counts"],
            ).filter(pa.array([len(c) > 0 for c in found]))

    schema = T.StructType().add("item", items.schema[item_col].dataType).add("terms", T.ArrayType(T.BinaryType())).add("counts", T.ArrayType(T.LongType()))
    once = items.groupBy(F.col(item_col).alias("item")).agg(F.array_join(F.array_sort(F.collect_set(text_col)), " ").alias("text"))
    return once.mapInArrow(counted, schema).withColumn("part", F.xxhash64("item"))


def document_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Rows (id, n, terms, counts) for documents with at least one term: ``n`` counts all
    of them, the arrays hold those of the vocabulary by number."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches):
        import pyarrow as pa

        for batch in batches:
            numbers, sizes, lengths, terms, counts = known.value, [], [], [], []
            for value in batch.column(1):
                found = term_counts(value.as_py())
                held = sorted((numbers[t], n) for t, n in found.items() if t in numbers)
                lengths.append(found.total())
                sizes.append(len(held))
                terms += [t for t, _ in held]
                counts += [n for _, n in held]
            ends = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(c, kind)) for c, kind in ((terms, pa.int32()), (counts, pa.int64()))]
            rows = pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["id", "n", "terms", "counts"])
            yield rows.filter(pa.array(np.array(lengths) > 0))

    schema = (
        T.StructType().add("id", T.LongType()).add("n", T.LongType())
        .add("terms", T.ArrayType(T.IntegerType())).add("counts", T.ArrayType(T.LongType()))
    )
    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(counted, schema)


def document_classes(rows: DataFrame, top: int) -> DataFrame:
    """The first ``top`` members of each class by id (null last): (class, nth, id, m, terms, counts).
    Rows are dealt by a hash and compared in full; each task passes on no more than ``top`` of a class."""
    order = (
        Window.partitionBy("signature", "m", "terms", "counts").orderBy(F.col("id").asc_nulls_last(), "row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    hashed = rows.filter(F.size("terms") > 0).withColumn("signature", F.xxhash64("m", "terms", "counts"))
    return (
        hashed.withColumn("nth", F.row_number().over(order)).withColumn("class", F.first("row").over(order))
        .filter(F.col("nth") <= top).select("class", "nth", "id", "m", "terms", "counts")
    )


class Block:
    """The terms of some items, their weights, and how often each item has each term."""

    def __init__(self, items: list, weights: np.ndarray, item_at: np.ndarray, term_at: np.ndarray, counts: np.ndarray):
        order = np.argsort(term_at, kind="stable")
        self.items, self.weights = items, weights
        self.item_at, self.term_at, self.counts = item_at[order], term_at[order], counts[order]
        # No partial score is larger than this; below 2**53 sums of doubles are exact.
        largest = np.bincount(item_at, counts * (weights[term_at] + 1.0) * 1e6, len(items)).max(initial=0)
        self.kind = np.float64 if largest < 2**53 else np.int64
        self.dense: dict[int, np.ndarray] = {}

    def table(self, first: int) -> np.ndarray:
        """Terms from number ``first`` on by items."""
        found = self.dense.get(first)
        if found is None:
            low, high = np.searchsorted(self.term_at, [first, first + TERMS_AT_ONCE])
            found = np.zeros((min(TERMS_AT_ONCE, len(self.weights) - first), len(self.items)), self.kind)
            found[self.term_at[low:high] - first, self.item_at[low:high]] = self.counts[low:high]
            if len(self.dense) < 4:
                self.dense[first] = found
        return found

    def scores(self, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The score of every class (rows) for every item (columns)."""
        row = np.repeat(np.arange(len(m)), sizes)
        value = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * m[row]))
        total = np.zeros((len(m), len(self.items)), self.kind)
        for first in range(0, len(self.weights), TERMS_AT_ONCE):
            table = self.table(first)
            here = (terms >= first) & (terms < first + TERMS_AT_ONCE)
            if here.any():
                held = np.zeros((len(m), len(table)), self.kind)
                held[row[here], terms[here] - first] = value[here]
                total += held @ table
        return total.astype(np.int64)


def best(found: list[np.ndarray], top: int) -> list[np.ndarray]:
    """Of columns (item, score, id, class), the ``top`` rows of each item by falling score, then id."""
    item, score, ids, _ = found
    order = np.lexsort((ids, -score, item))
    item = item[order]
    begin = np.searchsorted(item, item, side="left")
    return [c[order[np.arange(len(item)) - begin < top]] for c in found]


def best_classes(classes: DataFrame, block: Block, item_type: T.DataType, top: int) -> DataFrame:
    """For each item, the ``top`` classes of each task: (item, class, score, id)."""
    shared = classes.sparkSession.sparkContext.broadcast(block)

    def score(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        block, last = shared.value, np.iinfo(np.int64).max
        found = [np.zeros(0, np.int64) for _ in range(4)]
        least = np.zeros(len(block.items), np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = batch.column("id").fill_null(last).to_numpy()
                terms, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                sizes = batch.column("terms").value_lengths().to_numpy()
                scores = block.scores(batch.column("m").to_numpy(), sizes, terms, counts)
                row, item = np.nonzero((scores >= least) & (scores > 0))
                more = item, scores[row, item], ids[row], batch.column("class").to_numpy()[row]
                found = best([np.concatenate(c) for c in zip(found, more)], top)
                items, starts, held = np.unique(found[0], return_index=True, return_counts=True)
                full = held == top
                least[items[full]] = found[1][starts[full] + top - 1]
        item, scores, ids, classes_ = found
        names = pa.array([block.items[i] for i in item.tolist()], to_arrow_type(item_type))
        yield pa.RecordBatch.from_arrays(
            [names, pa.array(classes_), pa.array(scores), pa.array(ids, mask=ids == last)], names=["item", "class", "score", "id"]
        )

    schema = T.StructType().add("item", item_type)
    for name in ("class", "score", "id"):
        schema.add(name, T.LongType())
    return classes.select("class", "id", "m", "terms", "counts").mapInArrow(score, schema)


def search_block(docs: DataFrame, queries: list, item_type: T.DataType, top: int, id_col: str, text_col: str) -> DataFrame:
    """The result for the items in ``queries``, rows of ``item_terms``."""
    vocabulary = {term: number for number, term in enumerate(sorted({t for q in queries for t in q["terms"]}))}
    rows = document_terms(docs, vocabulary, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    rows = materialize(rows, "document_terms")
    size = rows.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for row in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term of the block at most
        weights[row["term"]] = math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * row["count"] + 1)))
    numbers = [vocabulary[t] for q in queries for t in q["terms"]]
    item_at = np.repeat(np.arange(len(queries)), [len(q["terms"]) for q in queries])
    counts = np.array([n for q in queries for n in q["counts"]], np.int64)
    block = Block([q["item"] for q in queries], weights, item_at, np.array(numbers), counts)

    whole = lambda value: F.lit(value or 1).cast("decimal(19,0)")
    length = F.expr("25 * cast(n as decimal(15,0))") * whole(size["documents"])
    rows = rows.withColumn("_length", length).withColumn("_terms", whole(size["terms"]))
    rows = rows.withColumn("m", F.expr("75 + (_length div _terms)").cast("long")).drop("_length", "_terms")
    members = materialize(document_classes(rows, top), "document_classes")
    found = best_classes(members.filter("nth = 1"), block, item_type, top)
    by_item = lambda *order: Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last(), *order)
    found = found.withColumn("nth", F.row_number().over(by_item("class"))).filter(F.col("nth") <= top)
    hits = found.select("item", "class", "score").join(members.select("class", "nth", "id"), "class")
    return hits.withColumn("rank", F.row_number().over(by_item("class", "nth"))).filter(F.col("rank") <= top).select("item", "rank", "id", "score")


def search(
    docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", block_items: int = BLOCK_ITEMS, block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """The ``top`` documents of each item with a score above 0: item, rank (from 1), id, score.

    Terms are runs of ASCII letters and digits and characters beyond ASCII, A to Z
    lower-cased. A term weighs more the fewer documents hold it; its gain from
    repeats levels off, sooner in short documents. Scores are whole numbers. Equal
    scores rank by id, which must be whole numbers; null ids come last.

    Null and empty texts have no terms: such documents are never found and such items
    find nothing. Rows of one item id are one item, equal texts once. Every row of
    ``docs`` is a document of its own, repeated or not.
    """
    queries = materialize(item_terms(items, item_col, item_text_col), "items")
    size = queries.agg(F.count(F.lit(1)).alias("items"), F.sum(F.size("terms")).alias("terms")).first()
    blocks = max(math.ceil(size["items"] / block_items), math.ceil((size["terms"] or 0) / block_terms))
    item_type = items.schema[item_col].dataType
    found = []
    for nth in range(blocks):
        block = queries.filter(F.pmod("part", F.lit(blocks)) == nth).orderBy("item").collect()
        if block:
            found.append(search_block(docs, block, item_type, top, id_col, text_col))
    if not found:
        empty = queries.select("item", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score"))
        found = [empty.filter("false")]
    result = reduce(DataFrame.union, found)
    return result.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
