"""Marketing copy: scoring part files with a classifier and embedding the
confidently classified rows with their platform template.

Flow: part files -> classify (label, score) -> one scored output per input
file -> keep label '0' with score above 0.95 -> quarantine unknown platforms
-> template -> embed -> replace the copy embedding table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from textvec.functions.predictions import first_prediction, prediction_pair
from textvec.plans import _sql
from textvec.functions.text import decode_source, is_known_source, render_platform_text
from textvec.operators.inference import classify_text, embed_text
from textvec.operators.models import HashingEncoder, LexiconClassifier
from textvec.operators.rows import confident, filter_confident, reject_share_check, with_reason
from textvec.session import materialize, run_dir
from textvec.sources.catalog import overwrite_table
from textvec.sources.parts import part_file_counts, part_file_rows, read_parquet_parts, write_parquet_parts
from textvec.sources.tables import COPY_MODEL_COLUMNS, COPY_POSTS, read_table

UNKNOWN_SOURCE = "unknown_source"


def _copy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "copy_posts")


# -- listing and reading part files ---------------------------------------------


def part_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part files of the copy listing with their row counts."""
    return part_file_counts(_copy(spark, data_dir))


def part_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every part file, with ``source_file`` naming its file."""
    rows = part_file_rows(_copy(spark, data_dir))
    cols = [c for c in COPY_POSTS.fieldNames() if c != "part_file"]
    return rows.select(*cols, F.col("part_file").alias("source_file"))


# -- classification -----------------------------------------------------------------


def classified_copy(spark: SparkSession, data_dir: str, classifier=None) -> DataFrame:
    """Every copy row with label and score replaced by the classifier's first
    prediction on ``content_clean``."""
    return classify_text(_copy(spark, data_dir), classifier or LexiconClassifier())


def stored_first_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """First element of each row's two-class prediction list built from its
    stored label and score (NULLs for an empty list; no argmax)."""
    df = _copy(spark, data_dir)
    first = first_prediction(prediction_pair("label", "score"))
    return df.select("dwd_content_id", first["label"].alias("label"), first["score"].alias("score"))


def score_copy_job(spark: SparkSession, rows: DataFrame, out_path: str, classifier=None,
                   file_col: str = "part_file") -> DataFrame:
    """Classify every row of the given part files and write one scored output
    per input file; a rerun replaces only the outputs of the files it read.
    ``file_col`` names the file of each row, ``source_file`` for files read with
    ``scan_parquet_parts``. Returns all outputs under ``out_path``."""
    scored = classify_text(rows, classifier or LexiconClassifier())
    write_parquet_parts(scored, out_path, file_col)
    return read_parquet_parts(spark, out_path, scored.schema, file_col)


def scored_part_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all part files of a data folder."""
    return score_copy_job(spark, part_file_rows(_copy(spark, data_dir)), f"{run_dir(spark, 'score_copy')}/scored")


def rescore_some_files(spark: SparkSession, data_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Score all part files, then rerun the scoring on some of them (a
    one-column ``part_file`` frame; by default the first third of the names
    in binary order, rounded up), replacing only their outputs."""
    copy = _copy(spark, data_dir)
    out = f"{run_dir(spark, 'rescore_copy')}/scored"
    score_copy_job(spark, part_file_rows(copy), out)
    if files is None:
        names = part_file_rows(copy).select("part_file").distinct()
        files = names.orderBy("part_file").limit(-(-names.count() // 3))
    subset = part_file_rows(copy).join(files.select("part_file"), "part_file", "left_semi")
    return score_copy_job(spark, subset.select(*COPY_POSTS.fieldNames()), out)


# -- confident rows, templates and embedding ----------------------------------------


def confident_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with stored label '0' and score above 0.95; the six model columns."""
    return filter_confident(_copy(spark, data_dir)).select(*COPY_MODEL_COLUMNS)


def platform_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each copy row's platform code and name (NULL when unknown)."""
    return _copy(spark, data_dir).select("dwd_content_id", "source", decode_source("source").alias("platform"))


def copy_model_text(df: DataFrame) -> DataFrame:
    """Append ``model_text``: the platform template of each row."""
    return df.withColumn(
        "model_text", render_platform_text(decode_source("source"), "className", "brandName", "content_clean")
    )


def platform_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input text of the confident rows with a known platform."""
    rows = confident_copy(spark, data_dir).where(is_known_source("source"))
    return copy_model_text(rows).select("dwd_content_id", "model_text")


def with_copy_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: ``unknown_source`` for NULL or unknown platform codes."""
    return with_reason(df, [(~is_known_source("source"), UNKNOWN_SOURCE)])


def quarantined_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every confident row with its reject reason (NULL when it is kept)."""
    return with_copy_reason(confident_copy(spark, data_dir)).select("dwd_content_id", "source", "reason")


def embed_copy(candidates: DataFrame, encoder, keep: tuple[str, ...] = ()) -> DataFrame:
    """Quarantine candidates with an unknown platform, embed the others with
    their platform template; every candidate comes out once with the ``keep``
    columns, ``reason`` (NULL when embedded) and ``embedding``."""
    staged = with_copy_reason(candidates)
    known = copy_model_text(staged.where(F.col("reason").isNull()))
    embedded = embed_text(known, encoder, "model_text", error="_err").select(
        *COPY_MODEL_COLUMNS, *keep, "embedding", F.col("_err").alias("reason")
    )
    rejected = staged.where(F.col("reason").isNotNull()).select(
        *COPY_MODEL_COLUMNS, *keep, F.lit(None).cast("array<double>").alias("embedding"), "reason"
    )
    return embedded.unionByName(rejected)


def embed_copy_job(
    spark: SparkSession,
    candidates: DataFrame,
    target: str,
    encoder,
    rejects_path: str,
    path: str | None = None,
    max_reject_ratio: float | None = None,
) -> dict:
    """Embed the candidate rows (already filtered before any inference),
    write the rejected ones with their reason to ``rejects_path`` and replace
    the target table with the embedded ones, unless the share of rejects is
    above ``max_reject_ratio``. Counts are gathered during the embedding pass
    itself; returns them."""
    obs = Observation("embed_copy")
    results = embed_copy(candidates, encoder)
    observed = results.observe(
        obs,
        F.count(F.lit(1)).alias("n_candidates"),
        F.count_if(F.col("reason").isNull()).alias("n_embedded"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
    )
    staged = materialize(observed, "embedded_copy")
    counts = obs.get
    staged.where(F.col("reason").isNotNull()).drop("embedding").write.mode("overwrite").parquet(rejects_path)
    reject_share_check(counts["n_rejected"], counts["n_candidates"], max_reject_ratio)
    overwrite_table(staged.where(F.col("reason").isNull()).drop("reason"), target, path)
    per_partition = (
        staged.where(F.col("reason").isNull())
        .groupBy(F.spark_partition_id().alias("partition"))
        .agg(F.count(F.lit(1)).alias("n_embedded"))
        .collect()
    )
    return {**counts, "per_partition": {r["partition"]: r["n_embedded"] for r in per_partition}}


def _run_embed_copy(spark: SparkSession, candidates: DataFrame, job: str) -> tuple[DataFrame, dict]:
    base = run_dir(spark, job)
    name = f"{job}_" + base.rsplit("/", 1)[-1]
    counts = embed_copy_job(spark, candidates, name, HashingEncoder(), f"{base}/rejects", f"{base}/table")
    return spark.table(name), counts


def copy_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the confident copy rows of a data folder into a fresh table."""
    return _run_embed_copy(spark, confident_copy(spark, data_dir), "embed_copy")[0]


def embedding_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates, embedded and rejected rows of one copy embedding run, as
    gathered by the run itself."""
    _, counts = _run_embed_copy(spark, confident_copy(spark, data_dir), "embed_copy_counts")
    row = [(int(counts["n_candidates"]), int(counts["n_embedded"]), int(counts["n_rejected"]))]
    return spark.createDataFrame(row, "n_candidates bigint, n_embedded bigint, n_rejected bigint")


def score_and_embed(spark: SparkSession, data_dir: str, classifier=None, encoder=None) -> DataFrame:
    """From part files to embedding table: classify afresh, write scored rows
    per input file, keep the newly confident rows and embed them."""
    base = run_dir(spark, "score_and_embed")
    scored = score_copy_job(spark, part_file_rows(_copy(spark, data_dir)), f"{base}/scored", classifier)
    candidates = filter_confident(scored).select(*COPY_MODEL_COLUMNS)
    name = "score_and_embed_" + base.rsplit("/", 1)[-1]
    embed_copy_job(spark, candidates, name, encoder or HashingEncoder(), f"{base}/rejects", f"{base}/table")
    return spark.table(name)


def confident_share_by_platform(df: DataFrame) -> DataFrame:
    """Per platform code: rows, confident rows on stored scores, and their share."""
    return (
        df.groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(confident()).alias("n_confident"))
        .withColumn("share", F.col("n_confident") / F.col("n_rows"))
    )


def confident_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``confident_share_by_platform`` of a data folder's copy."""
    return confident_share_by_platform(_copy(spark, data_dir))


# DuckDB SQL stating what the copy queries return, over the tables as views.

_ALL_COPY = "dwd_content_id, source, text, content_clean, brandName, className, label, score, part_file, published_at"
_SCORED_COLUMNS = (
    "dwd_content_id, source, text, content_clean, brandName, className, "
    f"{_sql.lexicon_label_sql('content_clean')} AS label, {_sql.lexicon_score_sql('content_clean')} AS score, "
    "part_file, published_at::TIMESTAMP AS published_at"
)

PART_FILES_SQL = (
    "SELECT part_file, count(*)::BIGINT AS n_rows FROM copy_posts WHERE starts_with(part_file, 'part') GROUP BY part_file"
)
PART_FILE_SCAN_SQL = (
    f"SELECT {_sql.COPY_COLUMNS}, label, score, published_at::TIMESTAMP AS published_at, part_file AS source_file "
    "FROM copy_posts "
    "WHERE starts_with(part_file, 'part')"
)
CLASSIFIED_COPY_SQL = f"SELECT {_SCORED_COLUMNS} FROM copy_posts"
SCORED_PART_FILES_SQL = f"SELECT {_SCORED_COLUMNS} FROM copy_posts WHERE starts_with(part_file, 'part')"
STORED_FIRST_PREDICTION_SQL = (
    "SELECT dwd_content_id, label, CASE WHEN label IS NULL THEN NULL ELSE score END AS score FROM copy_posts"
)
CONFIDENT_COPY_SQL = f"SELECT {_sql.COPY_COLUMNS} FROM copy_posts WHERE {_sql.confident_sql()}"
PLATFORM_NAMES_SQL = f"SELECT dwd_content_id, source, {_sql.platform_sql()} AS platform FROM copy_posts"
PLATFORM_TEXTS_SQL = (
    f"SELECT dwd_content_id, {_sql.platform_text_sql()} AS model_text FROM copy_posts "
    f"WHERE {_sql.confident_sql()} AND {_sql.known_source_sql()}"
)
QUARANTINED_COPY_SQL = (
    f"SELECT dwd_content_id, source, CASE WHEN {_sql.known_source_sql()} THEN NULL ELSE 'unknown_source' END "
    f"AS reason FROM copy_posts WHERE {_sql.confident_sql()}"
)
CONFIDENT_SHARE_SQL = (
    f"SELECT source, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {_sql.confident_sql()})::BIGINT "
    "AS n_confident, (count(*) FILTER (WHERE " + _sql.confident_sql() + "))::DOUBLE / count(*) AS share "
    "FROM copy_posts GROUP BY source"
)
EMBEDDING_COUNTS_SQL = (
    "SELECT count(*)::BIGINT AS n_candidates, "
    f"count(*) FILTER (WHERE {_sql.known_source_sql()})::BIGINT AS n_embedded, "
    f"count(*) FILTER (WHERE NOT {_sql.known_source_sql()})::BIGINT AS n_rejected "
    f"FROM copy_posts WHERE {_sql.confident_sql()}"
)
COPY_EMBEDDINGS_SQL = (
    "WITH "
    + _sql.hash_embed_ctes(
        f"SELECT * FROM copy_posts WHERE {_sql.confident_sql()} AND {_sql.known_source_sql()}",
        _sql.platform_text_sql(),
    )
    + f"SELECT {_sql.COPY_COLUMNS}, embedding FROM _emb"
)
SCORE_AND_EMBED_SQL = (
    "WITH "
    + _sql.hash_embed_ctes(
        f"SELECT * FROM (SELECT {_SCORED_COLUMNS} FROM copy_posts WHERE starts_with(part_file, 'part')) "
        f"WHERE {_sql.confident_sql()} AND {_sql.known_source_sql()}",
        _sql.platform_text_sql(),
    )
    + f"SELECT {_sql.COPY_COLUMNS}, embedding FROM _emb"
)
