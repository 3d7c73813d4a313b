"""License scans: an exact set-similarity join between text blocks and license templates.

A text is cut into overlapping windows of words, so every passage as long as
the longest template lies whole in one window. A window matches a template when
it contains at least ``threshold`` of the template's distinct words. Candidates
come from a prefix filter: words are ordered by how many documents hold them,
rarest first, and a window can only reach the threshold if it shares one of the
template's ``size - needed + 1`` rarest words. Length and positional filters
then discard windows with too few words left to match, and the overlap is
counted exactly. A template marked as a phrase must also stand word for word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textvec.llm.text import lower_words, string_array, table_of


@dataclass(frozen=True)
class Template:
    """``text`` in lower case, words parted by spaces; a phrase needs its words consecutively."""

    label: str
    text: str
    threshold: float = 1.0
    phrase: bool = False


PHRASES = (
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
)

#: Opening statements of common licenses. Short ones must be contained whole.
LICENSES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", 0.8),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", 0.8),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license", 0.8),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 0.8),
    Template("unlicense", "this is free and unencumbered software released into the public domain", 0.8),
    Template("cc-by-nc", "licensed under cc by nc"),
)


def token_order(docs: DataFrame, tokens: list[str], text_col: str = "text") -> list[str]:
    """The given tokens, those in the fewest documents first (ties in text order)."""
    found = docs.select(F.explode(F.array_intersect(string_array(tokens), lower_words(F.col(text_col)))).alias("token"))
    counts = {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}  # one row per template word at most
    return sorted(tokens, key=lambda t: (counts.get(t, 0), t))


def scan_licenses(
    docs: DataFrame,
    templates: tuple[Template, ...] = PHRASES + LICENSES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: its id, word count, phrase places and labels.

    ``places`` counts where phrase templates stand, ``first_word`` and
    ``last_word`` are the smallest and largest start among them (null without
    any). ``phrase_labels`` and ``labels`` are sorted arrays; ``score`` is the
    highest share of a matched template's words found, 0 without a match. Null
    and empty texts have no words; repeated rows are scanned one by one; other
    columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    order = token_order(docs, sorted({w for t in templates for w in t.text.split()}), text_col)
    rank = {w: i for i, w in enumerate(order)}
    rows, longest = [], 1
    for number, t in enumerate(templates):
        words = t.text.split()
        longest = max(longest, len(words))
        tokens = sorted(set(words), key=rank.__getitem__)
        needed = math.ceil(t.threshold * len(tokens) - 1e-9)
        prefix = tokens[: len(tokens) - needed + 1]
        for i, token in enumerate(prefix):
            rows.append({
                "token": token, "at": i, "template": number, "label": t.label, "tokens": tokens, "prefix": prefix,
                "needed": needed, "phrase": words if t.phrase else [],
            })
    index = table_of(
        spark, rows,
        "token string, at int, template int, label string, tokens array<string>, prefix array<string>, needed int, phrase array<string>",
    )
    rare = string_array(sorted({r["token"] for r in rows}, key=rank.__getitem__))
    stride = max(32, longest)

    texts = docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), lower_words(F.col(text_col)).alias("_words")
    )
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size("_words") - 1) / stride).cast("int"))),
        lambda b: F.struct((b * stride).alias("start"), F.slice("_words", b * stride + 1, 2 * stride).alias("words")),
    )
    blocks = texts.select(
        "_row", "_id", F.size("_words").cast("long").alias("n_words"),
        F.explode_outer(F.filter(windows, lambda w: F.arrays_overlap(w["words"], rare))).alias("block"),
    ).select("*", F.array_intersect(string_array(order), F.col("block.words")).alias("known"))
    probes = blocks.select("*", F.explode_outer(F.array_intersect("known", rare)).alias("token"))

    shared = F.size(F.array_intersect("tokens", "known"))
    left = F.least(F.size("tokens") - F.col("at"), F.size("known") - F.array_position("known", F.col("token")).cast("int") + 1)
    places = F.when(
        F.size("phrase") > 0,
        F.filter(
            F.sequence(F.lit(1), F.lit(stride)),
            lambda p: F.slice("block.words", p, F.size("phrase")) == F.col("phrase"),
        ),
    )
    matched = (
        probes.join(F.broadcast(index), "token", "left")  # as many rows as the templates have rare words
        .withColumn("first", F.element_at(F.array_intersect("prefix", "known"), 1) == F.col("token"))
        .withColumn("hit", F.col("first") & (F.size("known") >= F.col("needed")) & (left >= F.col("needed")) & (shared >= F.col("needed")))
        .withColumn("places", F.when(F.col("hit"), places))
        .withColumn("hit", F.col("hit") & ((F.size("phrase") == 0) | (F.size("places") > 0)))
        .select(
            "_row", "_id", "n_words",
            F.when(F.col("hit"), F.col("label")).alias("label"),
            F.when(F.col("hit") & (F.size("phrase") > 0), F.col("label")).alias("phrase_label"),
            F.when(F.col("hit"), shared / F.size("tokens")).alias("share"),
            F.when(F.col("hit") & (F.size("phrase") > 0), F.size("places")).alias("n"),
            F.when(F.col("hit"), F.col("block.start") + F.array_min("places") - 1).alias("low"),
            F.when(F.col("hit"), F.col("block.start") + F.array_max("places") - 1).alias("high"),
        )
    )
    return (
        matched.groupBy("_row")
        .agg(
            F.first("_id").alias(id_col), F.first("n_words").alias("n_words"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("places"),
            F.min("low").cast("long").alias("first_word"), F.max("high").cast("long").alias("last_word"),
            F.array_sort(F.collect_set("phrase_label")).alias("phrase_labels"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            F.coalesce(F.max("share"), F.lit(0.0)).cast("double").alias("score"),
        )
        .drop("_row")
    )
