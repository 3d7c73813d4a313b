"""Declared schemas of the pipeline's tables and readers that enforce them.

Reading with a declared schema (instead of inferring one) keeps a job's column
types stable when an upstream file changes, and lets Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Eight list columns of the tagged snapshot; only content_style holds JSON.
TAG_LIST_COLUMNS = [
    "brand_name_list",
    "category_name_list",
    "brand_keyword",
    "scenes_keyword_list",
    "content_style",
    "crowd_keyword_list",
    "dim_keyword_level3_list",
    "dim_keyword_level4_list",
]
TAG_PASS_COLUMNS = [
    "dwd_content_id",
    "source",
    "title",
    "content",
    "share_url",
    "brand_3class",
    "baichuan2_keyword",
    "baichuan2_keyword_clean",
]
JSON_LIST_COLUMN = "content_style"

TAGGED_POSTS = _schema(
    ("dwd_content_id", _S),
    ("source", _I),
    *[(c, _S) for c in TAG_PASS_COLUMNS[2:]],
    *[(c, _S) for c in TAG_LIST_COLUMNS],
)

COPY_POSTS = _schema(
    ("dwd_content_id", _S),
    ("source", _I),
    ("text", _S),
    ("content_clean", _S),
    ("brandName", _S),
    ("className", _S),
    ("label", _S),
    ("score", _D),
    ("part_file", _S),
    ("published_at", _TS),
)

# The six columns the copy model reads; they are what the embedding table keeps.
COPY_MODEL_COLUMNS = ["dwd_content_id", "source", "text", "content_clean", "brandName", "className"]

ARTICLES = _schema(
    ("id", _S),
    ("title", _S),
    ("content", _S),
    ("content_clean", _S),
    ("brand_bame_list", _S),
    ("ingested_at", _TS),
)
ARTICLE_COLUMNS = ["id", "title", "content", "content_clean", "brand_bame_list"]

ARTICLE_VECTORS = _schema(
    ("id", _S),
    ("title", _S),
    ("content", _S),
    ("content_clean", _S),
    ("brand_bame_list", _S),
    ("embedding", T.ArrayType(_D)),
)

VECTOR_STORE = _schema(
    ("id", _S),
    ("title", _S),
    ("content", _S),
    ("embedding", T.ArrayType(T.FloatType())),
    ("loaded_at", _TS),
)

SEARCH_LOG = _schema(
    ("request_id", _L),
    ("received_at", _TS),
    ("query", _S),
    ("encoder", _S),
    ("query_vector", T.ArrayType(_D)),
)

IVF_CENTROIDS = _schema(
    ("list_id", _I),
    ("centroid", T.ArrayType(T.FloatType())),
    ("trained_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "tagged_posts": TAGGED_POSTS,
    "copy_posts": COPY_POSTS,
    "articles": ARTICLES,
    "article_vectors": ARTICLE_VECTORS,
    "vector_store": VECTOR_STORE,
    "search_log": SEARCH_LOG,
    "ivf_centroids": IVF_CENTROIDS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None,
                max_bytes: int | None = None) -> DataFrame:
    """Read one table of a data folder as a stream of appended files, fixed
    schema: ``<name>.parquet`` and ``<name>-*.parquet`` (new parts of the table),
    each a file or a folder of files, are picked up as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet")
