"""The daily refresh: from the source catalog tables to clean tags, copy embeddings,
article embeddings and a searchable collection.

All four targets are first built aside. Only when the last is complete are they
switched in, which changes catalog entries and one manifest but no data. So a run
that stops while building leaves every old target as it was, and one that stops
while switching leaves each target whole, old or new; the next run puts all right.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textvec.operators.collection import CollectionSpec, VectorCollection, conform_collection
from textvec.operators.models import HashingEncoder
from textvec.operators.rows import filter_confident, project_columns
from textvec.plans import _sql
from textvec.plans.articles import ARTICLE_EMBEDDINGS_SQL, embed_articles
from textvec.plans.copy import embed_copy
from textvec.plans.publish import conformed_sql
from textvec.plans.tags import clean_tags
from textvec.session import path_exists, run_dir
from textvec.sources.catalog import point_table_at, register_view, scan_table
from textvec.sources.tables import COPY_MODEL_COLUMNS, SCHEMAS, table_path

SOURCES = ("tagged_posts", "copy_posts", "articles")
TARGETS = ("tagged_clean", "copy_embedded", "articles_embedded")
REPORT = "target string, n_read bigint, n_written bigint, n_refused bigint, n_left_out bigint"


@dataclass
class Refresh:
    """Names of the source and target tables, and where the collection is."""

    collection: str
    sources: dict[str, str] = field(default_factory=lambda: dict(zip(SOURCES, SOURCES)))
    targets: dict[str, str] = field(default_factory=lambda: dict(zip(TARGETS, TARGETS)))


def write_split(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write rows by whether they have a ``reason``, in one pass, so that a model's output
    is written once. Returns the accepted rows without it, and how many were refused."""
    spark = rows.sparkSession
    kept, refused = f"{path}/refused=false", f"{path}/refused=true"
    rows.withColumn("refused", F.col("reason").isNotNull()).write.partitionBy("refused").parquet(path)
    if not path_exists(spark, kept):
        rows.where("false").write.parquet(kept)
    count = spark.read.parquet(refused).count() if path_exists(spark, refused) else 0
    return spark.read.schema(rows.drop("reason").schema).parquet(kept), count


def refresh_catalog_job(spark: SparkSession, names: Refresh, encoder, spec: CollectionSpec | None = None) -> DataFrame:
    """Replace three tables and a collection by what the source tables hold now.

    Returns one row per target: rows read, written, refused with a reason and left
    out (copy that is not confident, repeated articles); also the view
    ``refresh_report``. Refused rows lie beside the files of their target, under
    ``refused=true``.
    """
    spec = spec or CollectionSpec(name=f"articles_{encoder.name}", encoder=encoder.name)
    base = run_dir(spark, "refresh_catalog")
    source = {name: scan_table(spark, table) for name, table in names.sources.items()}

    tagged = clean_tags(source["tagged_posts"])
    tagged.write.parquet(f"{base}/tagged_clean")
    built = {"tagged_clean": (spark.read.schema(tagged.schema).parquet(f"{base}/tagged_clean"), 0)}
    candidates = project_columns(filter_confident(source["copy_posts"]), COPY_MODEL_COLUMNS)
    built["copy_embedded"] = write_split(embed_copy(candidates, encoder), f"{base}/copy_embedded")
    built["articles_embedded"] = write_split(embed_articles(source["articles"], encoder), f"{base}/articles_embedded")
    accepted, refused = write_split(conform_collection(built["articles_embedded"][0], spec), f"{base}/collection_rows")

    rows = []
    for (target, (written, n_refused)), table in zip(built.items(), source.values()):
        n_read, n_written = table.count(), written.count()
        rows.append((target, n_read, n_written, n_refused, n_read - n_written - n_refused))
    n_accepted = accepted.count()
    rows.append(("collection", rows[-1][2], n_accepted, refused, rows[-1][2] - n_accepted - refused))

    collection = VectorCollection(spark, names.collection)
    staged = collection.stage(accepted, spec)
    for target, (written, _) in built.items():
        suffix = "" if target == "tagged_clean" else "/refused=false"
        point_table_at(spark, names.targets[target], f"{base}/{target}{suffix}", written.schema)
    collection.switch_to(staged, spec)
    return register_view(spark, rows, "refresh_report", REPORT)


def refreshed_catalog(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """Enter a data folder's tables in the catalog and run the refresh on them, under
    names of its own."""
    base = run_dir(spark, "refresh_tables")
    suffix = base.rsplit("/", 1)[-1]
    names = Refresh(f"{base}/collection", {s: f"{s}_{suffix}" for s in SOURCES}, {t: f"{t}_{suffix}" for t in TARGETS})
    for name, table in names.sources.items():
        spark.catalog.createTable(table, path=table_path(data_dir, name), source="parquet", schema=SCHEMAS[name])
    return refresh_catalog_job(spark, names, encoder or HashingEncoder())


# DuckDB SQL stating what the refresh reports, over the tables as views.

REFRESHED_CATALOG_SQL = f"""
WITH t AS (SELECT count(*) AS n FROM tagged_posts),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE {_sql.confident_sql()}) AS sure,
        count(*) FILTER (WHERE {_sql.confident_sql()} AND {_sql.known_source_sql()}) AS known FROM copy_posts),
e AS ({ARTICLE_EMBEDDINGS_SQL}),
k AS (SELECT count(*) AS n, count(*) FILTER (WHERE reason IS NULL) AS kept FROM ({conformed_sql("SELECT * FROM e")}))
SELECT 'tagged_clean' AS target, n AS n_read, n AS n_written, 0 AS n_refused, 0 AS n_left_out FROM t
UNION ALL SELECT 'copy_embedded', n, known, sure - known, n - sure FROM c
UNION ALL SELECT 'articles_embedded', (SELECT count(*) FROM articles), n, 0, (SELECT count(*) FROM articles) - n FROM k
UNION ALL SELECT 'collection', n, kept, n - kept, 0 FROM k"""
