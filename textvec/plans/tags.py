"""Tag cleaning of the daily tagged snapshot, and reports over it.

The job passes eight columns through and parses eight list columns held in
strings into string arrays: seven bracket lists and one JSON list. It is one
projection with no shuffle; rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textvec.functions.lists import clean_tag_items, filter_list_items, parse_bracket_list, parse_json_list
from textvec.session import run_dir
from textvec.sources.catalog import overwrite_table
from textvec.sources.tables import (
    JSON_LIST_COLUMN,
    TAG_LIST_COLUMNS,
    TAG_PASS_COLUMNS,
    TAGGED_POSTS,
    read_table,
)


def clean_tags(df: DataFrame) -> DataFrame:
    """Pass eight columns through and parse the eight list columns, in input
    order: bracket lists with ``parse_bracket_list`` (nothing dropped, as the
    upstream cleaning does) and ``content_style`` with ``parse_json_list``."""
    cols = []
    for c in TAGGED_POSTS.fieldNames():
        if c == JSON_LIST_COLUMN:
            cols.append(parse_json_list(c).alias(c))
        elif c in TAG_LIST_COLUMNS:
            cols.append(parse_bracket_list(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def clean_tags_job(spark: SparkSession, source: DataFrame, target: str, path: str | None = None) -> DataFrame:
    """Clean the snapshot and replace the whole target table (columns bound
    by name). Rerunning on the same snapshot leaves the same target."""
    overwrite_table(clean_tags(source), target, path)
    return spark.table(target)


def clean_tag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tag cleaning on a data folder's snapshot into a fresh table."""
    base = run_dir(spark, "clean_tags")
    name = "clean_tags_" + base.rsplit("/", 1)[-1]
    return clean_tags_job(spark, read_table(spark, data_dir, "tagged_posts"), name, f"{base}/table")


def brand_name_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand list of every snapshot row parsed as a bracket list."""
    df = read_table(spark, data_dir, "tagged_posts")
    return df.select("dwd_content_id", "brand_name_list", parse_bracket_list("brand_name_list").alias("brand_names"))


def category_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category list of every snapshot row with empty items dropped."""
    df = read_table(spark, data_dir, "tagged_posts")
    return df.select(
        "dwd_content_id", "category_name_list", filter_list_items("category_name_list", drop_empty=True).alias(
            "categories"
        )
    )


def content_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON content-style list of every snapshot row."""
    df = read_table(spark, data_dir, "tagged_posts")
    return df.select("dwd_content_id", "content_style", parse_json_list("content_style").alias("styles"))


def list_parse_audit(df: DataFrame) -> DataFrame:
    """Per list column: rows, NULLs, empty texts (``''`` or ``[]``), rows with
    an empty item, and rows whose JSON does not parse (``content_style`` only).
    One aggregation pass over the snapshot, then one row per column."""
    metrics = [F.count(F.lit(1)).alias("n_rows")]
    entries = []
    for c in TAG_LIST_COLUMNS:
        text = F.col(c)
        if c == JSON_LIST_COLUMN:
            parsed = parse_json_list(c)
            empty_items = F.exists(parsed, lambda x: x.isNull() | (x == ""))
            unparsed = text.isNotNull() & parsed.isNull()
        else:
            empty_items = F.array_contains(parse_bracket_list(c), "")
            unparsed = F.lit(False)
        metrics += [
            F.count_if(text.isNull()).alias(f"{c}__null"),
            F.count_if(text.isin("", "[]")).alias(f"{c}__empty"),
            F.count_if(text.isNotNull() & F.coalesce(empty_items, F.lit(False))).alias(f"{c}__items"),
            F.count_if(unparsed).alias(f"{c}__unparsed"),
        ]
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__empty").alias("n_empty"),
                F.col(f"{c}__items").alias("n_empty_items"),
                F.col(f"{c}__unparsed").alias("n_unparsed"),
            )
        )
    return df.agg(*metrics).select(F.inline(F.array(*entries)))


def list_parse_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``list_parse_audit`` of a data folder's snapshot."""
    return list_parse_audit(read_table(spark, data_dir, "tagged_posts"))


def tag_counts_by_platform(df: DataFrame) -> DataFrame:
    """Distinct posts per (platform code, brand tag). Tags are the bracket
    items trimmed of spaces and one pair of single quotes, empty ones dropped,
    case kept. NULL and unknown codes are groups of their own."""
    tags = df.select(
        "source", "dwd_content_id", F.explode(clean_tag_items("brand_name_list")).alias("brand")
    )
    return tags.groupBy("source", "brand").agg(F.count_distinct("dwd_content_id").alias("n_posts"))


def tag_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tag_counts_by_platform`` of a data folder's snapshot."""
    return tag_counts_by_platform(read_table(spark, data_dir, "tagged_posts"))


def conflicting_post_ids(df: DataFrame, key: str = "dwd_content_id") -> DataFrame:
    """Ids occurring more than once, with their row count and number of
    distinct versions (all columns compared exactly, NULLs equal). Identical
    rows are merged before the shuffle by a partial aggregation."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def conflicting_ids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conflicting_post_ids`` of a data folder's snapshot."""
    return conflicting_post_ids(read_table(spark, data_dir, "tagged_posts"))


__all__ = [
    "TAG_PASS_COLUMNS",
    "brand_name_items",
    "category_items",
    "clean_tag_table",
    "clean_tags",
    "clean_tags_job",
    "conflicting_ids_report",
    "conflicting_post_ids",
    "content_styles",
    "list_parse_audit",
    "list_parse_audit_report",
    "tag_counts_by_platform",
    "tag_counts_report",
]


# DuckDB SQL stating what the tag queries return, over the tables as views.


def _bracket_sql(col: str) -> str:
    return f"string_split(replace(replace({col}, '[', ''), ']', ''), ',')"


def _json_list_sql(col: str) -> str:
    return (
        f"CASE WHEN json_valid({col}) AND json_type({col}) = 'ARRAY' "
        f"THEN from_json({col}, '[\"VARCHAR\"]') END"
    )


CLEAN_TAGS_SQL = (
    "SELECT "
    + ", ".join(TAG_PASS_COLUMNS)
    + ", "
    + ", ".join(
        f"{_json_list_sql(c) if c == JSON_LIST_COLUMN else _bracket_sql(c)} AS {c}" for c in TAG_LIST_COLUMNS
    )
    + " FROM tagged_posts"
)

BRAND_NAME_ITEMS_SQL = (
    f"SELECT dwd_content_id, brand_name_list, {_bracket_sql('brand_name_list')} AS brand_names FROM tagged_posts"
)

CATEGORY_ITEMS_SQL = (
    "SELECT dwd_content_id, category_name_list, "
    f"list_filter({_bracket_sql('category_name_list')}, lambda x: length(x) > 0) AS categories FROM tagged_posts"
)

CONTENT_STYLES_SQL = (
    f"SELECT dwd_content_id, content_style, {_json_list_sql('content_style')} AS styles FROM tagged_posts"
)


def _audit_sql(c: str) -> str:
    if c == JSON_LIST_COLUMN:
        parsed = _json_list_sql(c)
        items = f"coalesce(list_bool_or(list_transform({parsed}, lambda x: x IS NULL OR x = '')), false)"
        unparsed = f"{c} IS NOT NULL AND ({parsed}) IS NULL"
    else:
        items = f"list_contains({_bracket_sql(c)}, '')"
        unparsed = "false"
    return (
        f"SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, "
        f"count(*) FILTER (WHERE {c} IN ('', '[]'))::BIGINT AS n_empty, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {items})::BIGINT AS n_empty_items, "
        f"count(*) FILTER (WHERE {unparsed})::BIGINT AS n_unparsed FROM tagged_posts"
    )


LIST_PARSE_AUDIT_SQL = " UNION ALL ".join(_audit_sql(c) for c in TAG_LIST_COLUMNS)

TAG_COUNTS_SQL = rf"""
WITH tags AS (
  SELECT source, dwd_content_id,
         unnest(list_filter(list_transform({_bracket_sql('brand_name_list')},
                lambda x: trim(regexp_replace(trim(x), '^''([\s\S]*)''$', '\1'))), lambda x: x <> '')) AS brand
  FROM tagged_posts)
SELECT source, brand, count(DISTINCT dwd_content_id)::BIGINT AS n_posts FROM tags GROUP BY source, brand
"""

CONFLICTING_IDS_SQL = """
SELECT dwd_content_id, count(*)::BIGINT AS n_rows, count(DISTINCT t)::BIGINT AS n_versions
FROM tagged_posts AS t GROUP BY dwd_content_id HAVING count(*) > 1
"""
