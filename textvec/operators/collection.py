"""Vector collections stored as Parquet through Spark.

A collection is a folder holding

* ``manifest/``  one row for each change, the last of which counts: name,
  declared fields and limits, dimension, metric, encoder name, rows version,
  its loads in order and list count;
* ``rows/v=<version>/load=<load>/``  the stored rows (``id, title, content,
  embedding`` as ``array<float>``, and in an open collection ``dynamic``, a
  variant of the undeclared fields), grouped in ``list_id=<n>/`` folders when
  an index is built;
* ``replaced/v=<version>/load=<load>/``  ids whose earlier rows that load replaced;
* ``centroids/v=<version>/``  the inverted-file centroids, when indexed. Lists that
  were split have none; their rows lie in the lists of their parts.

Every change first writes its files and then the manifest, so readers see the
collection as it was or as it becomes, and what a stopped job left behind is never
read. ``append`` adds ids the collection does not hold yet, ``update`` also replaces
stored rows: readers leave outdated rows out until ``merge`` drops them. One job at a
time may change a collection.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textvec.functions.text import CONTENT_LIMIT, ID_LIMIT, TITLE_LIMIT, truncate_text
from textvec.functions.vectors import EMBEDDING_DIM, all_finite
from textvec.operators.ivf import assign_lists, build_ivf_index, load_centroids
from textvec.operators.list_splits import split_lists, with_parts
from textvec.session import materialize, path_exists


#: The column that holds undeclared fields.
DYNAMIC = "dynamic"


@dataclass
class CollectionSpec:
    """Declared schema of a collection: a required string key, bounded text
    fields (limits in code points) and one float vector of fixed dimension."""

    name: str
    encoder: str
    dim: int = EMBEDDING_DIM
    metric: str = "L2"
    id_limit: int = ID_LIMIT
    text_limits: dict[str, int] = field(default_factory=lambda: {"title": TITLE_LIMIT, "content": CONTENT_LIMIT})
    dynamic_fields: bool = False
    shards: int | None = None

    @property
    def fields(self) -> list[str]:
        return ["id", *self.text_limits, "embedding"]

    @property
    def columns(self) -> list[str]:
        """What is stored of each row."""
        return self.fields + [DYNAMIC] * self.dynamic_fields

    @property
    def schema(self) -> T.StructType:
        schema = T.StructType([T.StructField(f, T.StringType()) for f in ["id", *self.text_limits]])
        schema.add("embedding", T.ArrayType(T.FloatType()))
        return schema.add(DYNAMIC, T.VariantType()) if self.dynamic_fields else schema


def conform_collection(df: DataFrame, spec: CollectionSpec, content_col: str = "content_clean",
                       check_duplicates: bool = True, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Fit rows to the collection's schema and give each row a ``reason``:
    NULL when the collection accepts it, else the first that applies of
    ``null_id``, ``id_too_long`` (ids are never cut), ``duplicate_id`` (every
    copy of an id repeated within the batch), ``null_<field>``,
    ``null_embedding``, ``wrong_dimension`` and ``non_finite``.

    Text fields are cut as the loader does (``truncate_text``), the vector is
    rounded to 32-bit floats. Returns ``id``, the text fields, ``embedding``
    and ``reason`` (plus the ``keep`` columns), and for an open collection
    ``dynamic`` with all other columns; use ``rows.split_rejects`` to
    separate the two sides. ``check_duplicates=False`` skips the repeated-id
    rule, for callers that pick one row per id themselves.
    """
    sources = {"title": "title", "content": content_col}
    text_cols = [truncate_text(F.col(sources.get(f, f)), lim).alias(f) for f, lim in spec.text_limits.items()]
    emb = F.col("embedding").cast(T.ArrayType(T.FloatType()))
    dynamic = []
    if spec.dynamic_fields:
        declared = {"id", "embedding", *keep, *(sources.get(f, f) for f in spec.text_limits)}
        dynamic = [dynamic_object([c for c in df.columns if c not in declared]).alias(DYNAMIC)]
    staged = df.select(F.col("id"), *text_cols, emb.alias("embedding"), *dynamic, *keep)
    if check_duplicates:
        # Repeated ids are counted from the id column alone, pre-aggregated
        # before the shuffle; only they are joined back.
        copies = df.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
        with_copies = staged.join(copies, "id", "left")
    else:
        with_copies = staged.withColumn("_copies", F.lit(1))
    rules: list[tuple[Column, str]] = [
        (F.col("id").isNull(), "null_id"),
        (F.length("id") > spec.id_limit, "id_too_long"),
        (F.col("_copies") > 1, "duplicate_id"),
        *[(F.col(f).isNull(), f"null_{f}") for f in spec.text_limits],
        (F.col("embedding").isNull(), "null_embedding"),
        (F.size("embedding") != spec.dim, "wrong_dimension"),
        (~all_finite("embedding"), "non_finite"),
    ]
    reason = F.lit(None).cast("string")
    for bad, why in reversed(rules):
        reason = F.when(F.coalesce(bad, F.lit(False)), F.lit(why)).otherwise(reason)
    return with_copies.select(*spec.columns, reason.alias("reason"), *keep)


def dynamic_object(columns: list[str]) -> Column:
    """The columns as one ``variant`` object; NULL values become JSON nulls."""
    if not columns:
        return F.parse_json(F.lit("{}"))
    return F.parse_json(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}))


def pack_dynamic_fields(df: DataFrame, declared: list[str], out: str = "dynamic") -> DataFrame:
    """Keep the columns a collection does not declare as one ``variant``
    object per row (NULL values become JSON nulls); read a field back with
    ``try_variant_get(dynamic, '$.name', 'string')``."""
    extras = [c for c in df.columns if c not in declared]
    return df.select(*[c for c in declared if c in df.columns], dynamic_object(extras).alias(out))


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("spec", T.StringType()),
        T.StructField("dim", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("encoder", T.StringType()),
        T.StructField("rows_version", T.StringType()),
        T.StructField("nlist", T.IntegerType()),
        T.StructField("number", T.LongType()),
        T.StructField("loads", T.ArrayType(T.StringType())),
        T.StructField("replacing", T.ArrayType(T.StringType())),
        T.StructField("centroids_version", T.StringType()),
        T.StructField("split_lists", T.ArrayType(T.IntegerType())),
    ]
)


class VectorCollection:
    """A vector collection under ``root`` (a folder any executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest: dict | None = None

    # -- manifest -----------------------------------------------------------
    def manifest(self, refresh: bool = False) -> dict:
        """The collection's manifest (read once, then kept until this object
        writes a new one or ``refresh`` is asked for)."""
        if self._manifest is None or refresh:
            stored = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifest")
            row = stored.orderBy(F.desc_nulls_last("number")).first()
            if row is None:
                raise FileNotFoundError(f"no collection at {self.root}")
            self._manifest = row.asDict()
        return self._manifest

    def spec(self) -> CollectionSpec:
        return CollectionSpec(**json.loads(self.manifest()["spec"]))

    def _write_manifest(self, spec: CollectionSpec, version: str, nlist: int | None, loads: list[str],
                        replacing: list[str] = (), centroids_version: str | None = None, split_lists: list[int] = ()) -> None:
        """Add a manifest with the next number. The earlier ones stay, so a stop at any
        moment leaves a readable collection. Centroids have the rows' version if no other is given."""
        path = f"{self.root}/manifest"
        number = 1
        if path_exists(self.spark, path):
            last = self.spark.read.schema(MANIFEST_SCHEMA).parquet(path).agg(F.max("number")).first()[0]
            number = (last or 0) + 1
        row = (spec.name, json.dumps(asdict(spec)), spec.dim, spec.metric, spec.encoder, version, nlist, number,
               list(loads), list(replacing), centroids_version or version, list(split_lists))
        self.spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        self._manifest = dict(zip(MANIFEST_SCHEMA.fieldNames(), row))

    # -- rows ---------------------------------------------------------------
    def _read_loads(self, kind: str, loads: list[str], schema: T.StructType) -> DataFrame:
        base = f"{self.root}/{kind}/v={self.manifest()['rows_version']}"
        read = self.spark.read.schema(schema).option("basePath", base)
        return read.parquet(*[f"{base}/load={load}" for load in loads])

    def _written_rows(self) -> DataFrame:
        """All rows of all loads with ``load``, outdated ones too."""
        m = self.manifest()
        schema = self.spec().schema.add("load", T.StringType())
        if m["nlist"] is not None:
            schema = schema.add("list_id", T.IntegerType())
        written = self._read_loads("rows", m["loads"], schema)
        return written.where(~F.col("list_id").isin(m["split_lists"])) if m["split_lists"] else written

    def rows(self) -> DataFrame:
        """The stored rows (with ``list_id`` when indexed), without replaced ones."""
        m = self.manifest()
        written = self._written_rows()
        if m["replacing"]:
            # A row is outdated if a later load replaced its id.
            order = lambda: F.array_position(F.array(*map(F.lit, m["loads"])), F.col("load"))
            schema = T.StructType().add("id", T.StringType()).add("load", T.StringType())
            since = self._read_loads("replaced", m["replacing"], schema).groupBy("id").agg(F.max(order()).alias("_since"))
            written = written.join(since, "id", "left").where(F.col("_since").isNull() | (order() >= F.col("_since"))).drop("_since")
        return written.drop("load")

    def payload(self, output_fields: Mapping[str, str] | Sequence[str]) -> DataFrame:
        """``id`` and the named fields of every row. A field is a declared one or, in an
        open collection, any other, which is NULL where a row lacks it. Undeclared
        fields are read as strings unless a mapping gives their type;
        ``dynamic.<name>`` reads one whose name is declared too."""
        spec = self.spec()
        types = dict(output_fields) if isinstance(output_fields, Mapping) else dict.fromkeys(output_fields, "string")
        chosen = []
        for name, kind in types.items():
            if name in spec.fields:
                chosen += [F.col(name)] if name != "id" else []
            elif spec.dynamic_fields:
                key = name.removeprefix(f"{DYNAMIC}.").replace("\\", "\\\\").replace('"', '\\"')
                chosen.append(F.try_variant_get(F.col(DYNAMIC), f'$["{key}"]', kind).alias(name))
            else:
                raise ValueError(f"the collection has no field {name!r}")
        return self.rows().select("id", *chosen)

    def centroids(self) -> DataFrame | None:
        m = self.manifest()
        if m["nlist"] is None:
            return None
        return self.spark.read.parquet(self._centroids_path(m["centroids_version"]))

    def _centroids_path(self, version: str) -> str:
        return f"{self.root}/centroids/v={version}"

    @classmethod
    def create(cls, spark: SparkSession, root: str, spec: CollectionSpec, rows: DataFrame | None = None
               ) -> "VectorCollection":
        """Create an empty collection, or one holding ``rows`` as they are
        (rows an earlier loader accepted; only the stored columns are kept)."""
        coll = cls(spark, root)
        coll.switch_to(coll.stage(spark.createDataFrame([], spec.schema) if rows is None else rows, spec), spec)
        return coll

    def stage(self, rows: DataFrame, spec: CollectionSpec | None = None) -> tuple[str, str]:
        """Write ``rows`` as a new version that no reader sees yet; see ``switch_to``."""
        version, load = uuid.uuid4().hex, _new_load()
        self._write_rows(rows, version, load, spec or self.spec())
        return version, load

    def switch_to(self, staged: tuple[str, str], spec: CollectionSpec | None = None) -> None:
        """Make a staged version the collection's rows, without an index."""
        self._write_manifest(spec or self.spec(), staged[0], None, [staged[1]])

    def _write_rows(self, df: DataFrame, version: str, load: str, spec: CollectionSpec, indexed: bool = False) -> None:
        out = df.select(*_stored_columns(df, spec), *["list_id"] * indexed)
        if spec.shards:
            out = out.repartition(spec.shards, "id")
        writer = out.write
        if indexed:
            # Group rows by list with adaptive rebalancing: small lists share
            # tasks and a list holding a large share of rows is split.
            writer = out.hint("rebalance", "list_id").sortWithinPartitions("list_id").write.partitionBy("list_id")
        writer.parquet(f"{self.root}/rows/v={version}/load={load}")

    def _add_load(self, new: DataFrame, replaced: DataFrame | None = None) -> None:
        """Write rows as a further load, each in the list of its nearest stored centroid."""
        m, spec, load = self.manifest(), self.spec(), _new_load()
        centroids = self.centroids()
        if centroids is not None:
            new = assign_lists(new, centroids)
        self._write_rows(new, m["rows_version"], load, spec, indexed=centroids is not None)
        replacing = list(m["replacing"])
        if replaced is not None:
            replaced.select("id").write.parquet(f"{self.root}/replaced/v={m['rows_version']}/load={load}")
            replacing.append(load)
        self._write_manifest(spec, m["rows_version"], m["nlist"], [*m["loads"], load], replacing, m["centroids_version"], m["split_lists"])

    def append(self, accepted: DataFrame) -> DataFrame:
        """Append accepted rows whose id the collection does not hold yet;
        returns the rows that were new. Loading the same batch twice adds
        nothing the second time. When indexed, each new row goes to the list
        of its nearest stored centroid."""
        spec = self.spec()
        existing = self._written_rows().select("id")
        new = accepted.select(*_stored_columns(accepted, spec)).join(existing, "id", "left_anti")
        new = materialize(new, "new_rows")
        if not new.isEmpty():
            self._add_load(new)
        return new

    def update(self, accepted: DataFrame) -> DataFrame:
        """Replace the stored rows of accepted ids, which must not repeat, and add the
        other accepted rows; returns what was written. Rows equal to the stored ones are
        not written again, so a rerun changes nothing. Centroids are not retrained."""
        spec = self.spec()
        hashed = [F.to_json(c) if c == DYNAMIC else F.col(c) for c in spec.columns if c != "id"]
        known = self.rows().select("id", F.xxhash64(*hashed).alias("_long"), F.hash(*hashed).alias("_int"))
        changed = (
            accepted.select(*_stored_columns(accepted, spec)).withColumns({"_l": F.xxhash64(*hashed), "_i": F.hash(*hashed)})
            .join(known, "id", "left").withColumn("_stored", F.col("_long").isNotNull())
            .where(~F.col("_stored") | (F.col("_l") != F.col("_long")) | (F.col("_i") != F.col("_int")))
        )
        changed = materialize(changed.select(*spec.columns, "_stored"), "changed_rows")
        if not changed.isEmpty():
            replaced = changed.where("_stored")
            self._add_load(changed.drop("_stored"), None if replaced.isEmpty() else replaced)
        return changed.drop("_stored")

    def merge(self) -> None:
        """Write the current rows anew as one load, with the same lists and centroids, so
        that readers need not leave out replaced rows. Worth its cost after many loads."""
        m, spec, version, load = self.manifest(), self.spec(), uuid.uuid4().hex, _new_load()
        centroids = self.centroids()
        if centroids is not None:
            centroids.write.parquet(self._centroids_path(version))
        self._write_rows(self.rows(), version, load, spec, indexed=centroids is not None)
        self._write_manifest(spec, version, m["nlist"], [load])

    def split_full_lists(self, limit: float) -> DataFrame:
        """Split the lists with more than ``limit`` rows until no part has more, unless its
        vectors are all equal. Searches and appends use the parts in place of the list;
        the files of all other lists stay as they are. Returns (id, list_id, part) of the
        rows of split lists: the list they were in and the halves they fell in, as digits."""
        m, spec, load = self.manifest(), self.spec(), _new_load()
        centroids, rows = self.centroids(), self.rows()
        if centroids is None:
            raise ValueError("the collection has no index")
        full = [r["list_id"] for r in rows.groupBy("list_id").count().where(F.col("count") > limit).collect()]
        held = materialize(rows.where(F.col("list_id").isin(full)), "full_lists")
        splits = split_lists(held, limit)
        ids, _ = load_centroids(centroids)
        parts = sorted(node for node in splits.means if node[1])
        numbers = {node: int(ids.max()) + n for n, node in enumerate(parts, 1)}
        gone = sorted({number for number, _ in parts})
        moved = with_parts(held.where(F.col("list_id").isin(gone)), splits, numbers)
        moved = materialize(moved, "split_rows")
        if gone:
            version = uuid.uuid4().hex
            added = self.spark.createDataFrame([(numbers[n], splits.means[n].tolist()) for n in parts], "list_id int, centroid array<double>")
            left = centroids.where(~F.col("list_id").isin(gone)).select("list_id", F.col("centroid").cast("array<double>"))
            left.union(added).coalesce(1).write.parquet(self._centroids_path(version))
            self._write_rows(moved.drop("list_id").withColumnRenamed("new_list", "list_id"), m["rows_version"], load, spec, indexed=True)
            self._write_manifest(spec, m["rows_version"], len(ids) - len(gone) + len(parts), [*m["loads"], load], m["replacing"],
                                 version, [*m["split_lists"], *gone])
        return moved.select("id", "list_id", "part")

    def overwrite(self, accepted: DataFrame) -> None:
        """Replace all rows (and drop the index) with ``accepted``."""
        self.switch_to(self.stage(accepted))

    def build_index(self, nlist: int | None = None, seed: int = 42) -> DataFrame | None:
        """Train inverted lists on the stored rows and rewrite them grouped by
        list; returns the centroids. A rebuild may renumber lists. An empty
        collection has nothing to train on: it stays without an index."""
        rows = self.rows().select(*self.spec().columns)
        if rows.isEmpty():
            return None
        centroids, assigned = build_ivf_index(rows, nlist=nlist, seed=seed)
        self._write_indexed(centroids, lambda _: assigned)
        return self.centroids()

    def attach_index(self, centroids: DataFrame, list_col: str = "list_id", centroid_col: str = "centroid") -> None:
        """Index the stored rows with centroids trained elsewhere (no
        retraining): store the centroids and regroup rows by nearest list."""
        chosen = centroids.select(
            F.col(list_col).cast("int").alias("list_id"), F.col(centroid_col).cast("array<double>").alias("centroid")
        )
        self._write_indexed(chosen, lambda stored: assign_lists(self.rows().select(*self.spec().columns), stored))

    def _write_indexed(self, centroids: DataFrame, assigned: Callable[[DataFrame], DataFrame]) -> None:
        """Store centroids and the rows assigned to them as a new version."""
        spec, version, load = self.spec(), uuid.uuid4().hex, _new_load()
        centroids.write.parquet(self._centroids_path(version))
        stored = self.spark.read.parquet(self._centroids_path(version))
        self._write_rows(assigned(stored), version, load, spec, indexed=True)
        self._write_manifest(spec, version, len(load_centroids(stored)[0]), [load])


def _new_load() -> str:
    return f"l{uuid.uuid4().hex}"


def _stored_columns(df: DataFrame, spec: CollectionSpec) -> list[Column]:
    """The columns that a collection stores of ``df``; without ``dynamic`` a row has no undeclared fields."""
    missing = F.lit(None).cast("variant").alias(DYNAMIC)
    return [missing if c == DYNAMIC and c not in df.columns else F.col(c) for c in spec.columns]


def load_collection(df: DataFrame, root: str, spec: CollectionSpec, mode: str = "append",
                    content_col: str = "content_clean") -> tuple["VectorCollection", DataFrame]:
    """Validate rows against the collection's schema and load the accepted
    ones into the collection at ``root`` (created when missing): ``append``
    adds ids not stored yet, ``overwrite`` replaces all rows and drops the
    index. Returns the collection and the refused rows with their reason."""
    spark = df.sparkSession
    if path_exists(spark, f"{root.rstrip('/')}/manifest"):
        coll = VectorCollection(spark, root)
        coll.manifest()
    else:
        coll = VectorCollection.create(spark, root, spec)
    staged = conform_collection(df, spec, content_col=content_col)
    accepted = staged.where(F.col("reason").isNull()).drop("reason")
    refused = staged.where(F.col("reason").isNotNull())
    if mode == "overwrite":
        coll.overwrite(accepted)
    elif mode == "append":
        coll.append(accepted)
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    return coll, refused
