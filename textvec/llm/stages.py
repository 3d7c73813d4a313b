"""Filtering steps that return documents with the columns they came with.

A document is known by its id and a hash of its text, so rows without an id and
different texts under one id are kept apart; rows equal in both count as copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textvec.llm.exact_copies import exact_copies
from textvec.llm.near_duplicates import near_duplicates
from textvec.llm.repeated_paragraphs import repeated_paragraphs
from textvec.llm.toxicity import fit_chain


def name_of(id_: Column, text: Column) -> Column:
    return F.struct(id_.alias("id"), F.xxhash64(text).alias("text"))


def named(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(name_of(F.col(id_col), F.col(text_col)).alias("name"), F.col(text_col).alias("text"))


def key_of(name: Column) -> Column:
    return F.concat_ws("|", F.coalesce(name["id"].cast("string"), F.lit("")), name["text"].cast("string"))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Whole rows as ``doc`` beside their ``key``, so that no column name can clash."""
    return docs.select(F.struct("*").alias("doc"), key_of(name_of(F.col(id_col), F.col(text_col))).alias("key"))


def rows_of(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents whose names are in ``kept``, each once."""
    keys = kept.select(key_of(F.col("name")).alias("key")).distinct()
    first = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    chosen = keyed(docs, id_col, text_col).join(keys, "key", "left_semi")
    return chosen.withColumn("nth", first).filter("nth = 1").select("doc.*")


def without_toxic(
    docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("quality", "toxic"), threshold: float | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The documents whose last category stays under ``threshold``, by default the chain's
    own; all of them without usable labels."""
    chain = fit_chain(docs, labels, list(categories), id_col=id_col, text_col=text_col)
    if chain is None or chain.models[-1][0] != categories[-1]:
        return docs
    scored = chain.transform(docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text")))
    return scored.filter(F.col(f"p_{categories[-1]}") < (chain.threshold if threshold is None else threshold)).select("doc.*")


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Of documents of equal text, the one with the largest id."""
    found = exact_copies(named(docs, id_col, text_col), "name", "text")
    return rows_of(docs, found.filter("kept"), id_col, text_col)


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    found = near_duplicates(named(docs, id_col, text_col), size, percent, "name", "text")
    return rows_of(docs, found.filter("kept"), id_col, text_col)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The documents without the passages that stand in an earlier one too.

    A document that loses all its text is dropped; one that had none stays. A
    ``length_col`` among the columns is brought up to date where text was cut.
    """
    found = repeated_paragraphs(named(docs, id_col, text_col), id_col="name", text_col="text").filter("not kept")
    cuts = found.groupBy(key_of(F.col("name")).alias("key")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    rows = keyed(docs, id_col, text_col).join(cuts, "key", "left").select("doc.*", F.col("cuts").alias("_cuts_of_text"))
    place, length = docs.columns.index(text_col), docs.columns.index(length_col) if length_col in docs.columns else None

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            columns, keep = list(batch.columns), [True] * batch.num_rows
            spans, texts = columns.pop(), columns[place].to_pylist()
            lengths = columns[length].to_pylist() if length is not None else []
            for row, cells in enumerate(spans.to_pylist()):
                if cells:
                    text, at, left = texts[row], 0, []
                    for span in cells:
                        left.append(text[at : span["start"]])
                        at = max(at, span["end"])  # spans can overlap
                    texts[row] = "".join([*left, text[at:]])
                    keep[row] = bool(texts[row].strip())
                    if lengths:
                        lengths[row] = len(texts[row])
            columns[place] = pa.array(texts, columns[place].type)
            if lengths:
                columns[length] = pa.array(lengths, columns[length].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1]).filter(pa.array(keep))

    return rows.mapInArrow(cut, docs.schema)
