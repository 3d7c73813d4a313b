"""k-nearest-neighbour search under squared L2, as Spark jobs.

Collection rows and queries are cut into blocks of at most ``block_rows`` rows and
``block_queries`` queries. Distances of a (row block, query block) cell are computed
with NumPy and only the best ``k`` rows per query leave it, so no (query, row) pair is
ever materialised as a Spark row. A final ``row_number() <= k`` per query (planned as a
group limit on both sides of the shuffle) merges the cells. Blocks meet in two ways:

* ``scan_blocks``, where most queries meet most rows: blocks are written once, a row for
  each, and their cross join reads them from there, so no vector is shuffled, however
  many blocks the other side has. A task keeps a few query blocks with their best rows so
  far while row blocks pass by, so the hits that leave it do not grow with the collection;
* ``block_search``, where queries probe a few inverted lists: each list's rows and probing
  queries are shuffled to the list's cells.

Distances are the sum of squared element differences in double, summed from
the first element on, which equals ``functions.l2_distance`` bit for bit. The
blocks first rank with a fast matrix product and then recompute the exact sum
for every row within a safe margin of the k-th, so rounding in the fast path
can never change which rows are returned or their order. Ties go to the
smaller row id in binary text order.
"""

from __future__ import annotations

import itertools
import math
from typing import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textvec.session import materialize

# Cells hold at most this many collection rows and queries.
BLOCK_ROWS = 4096
BLOCK_QUERIES = 1024
# Query blocks that a task of an exact search keeps while it reads row blocks.
QUERY_BLOCKS_PER_TASK = 8
# New hits of a query block that are gathered before only the best are kept.
HITS_AT_ONCE = 50_000
# Vector elements that exact distances are computed for at once.
ELEMENTS_AT_ONCE = 2_000_000
# Exact search may first group collections above this many rows into lists,
# so that it can skip lists that distance bounds rule out. Off by default:
# with high-dimensional vectors whose clusters overlap the bounds rarely skip
# anything, and the grouping costs extra passes.
PRUNE_ABOVE_ROWS: int | None = None


def stack(values: Iterable) -> np.ndarray:
    """A float64 matrix from a column of equal-length arrays."""
    vals = list(values)
    if not vals:
        return np.zeros((0, 0), dtype=np.float64)
    return np.asarray(np.stack([np.asarray(v, dtype=np.float64) for v in vals]), dtype=np.float64)


def exact_sq_dist(q: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of squared differences of ``q`` to each row, summed left to right."""
    if rows.shape[0] == 0:
        return np.zeros(0)
    d = rows - q
    return np.cumsum(d * d, axis=1)[:, -1]


def approx_sq_dist(queries: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fast squared distances via a matrix product, with a per-query error margin."""
    qn = np.einsum("ij,ij->i", queries, queries)
    rn = np.einsum("ij,ij->i", rows, rows)
    d = queries @ rows.T
    d *= -2.0
    d += qn[:, None]
    d += rn[None, :]
    margin = 1e-9 * (qn + (rn.max() if rn.size else 0.0)) + 1e-12
    return d, margin


def nearest_in_block(
    queries: np.ndarray,
    rows: np.ndarray,
    row_keys: np.ndarray,
    k: int,
    exclude_self: bool = False,
    query_keys: np.ndarray | None = None,
    row_ids: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of each query: (query, row, exact distance), as
    indices, ordered by query, distance and row key. ``exclude_self`` skips rows
    whose key equals the query's key (a row is not its own neighbour).

    Candidates come from the fast distances; every row within the rounding
    margin of the k-th is measured exactly, for a bounded number of them at a time.
    """
    nq, nr = queries.shape[0], rows.shape[0]
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if nq == 0 or nr == 0:
        return none
    approx, margin = approx_sq_dist(queries, rows)
    if exclude_self:
        ids = row_keys if row_ids is None else row_ids
        approx[query_keys[:, None] == ids[None, :]] = np.inf
    key_rank = np.empty(nr, dtype=np.int64)
    key_rank[np.argsort(row_keys, kind="stable")] = np.arange(nr)
    kk = np.minimum(k, np.isfinite(approx).sum(axis=1))
    kmax = int(kk.max())
    if kmax == 0:
        return none
    part_d = np.partition(approx, kmax - 1, axis=1)[:, :kmax] if kmax < nr else approx.copy()
    part_d.sort(axis=1)
    kth = part_d[np.arange(nq), np.maximum(kk - 1, 0)]
    within = approx <= np.where(kk > 0, kth + 2.0 * margin, -np.inf)[:, None]
    query, cand = np.nonzero(within)
    exact = np.empty(len(cand))
    at_once = max(1, ELEMENTS_AT_ONCE // max(1, rows.shape[1]))
    for start in range(0, len(cand), at_once):
        part = slice(start, start + at_once)
        diffs = rows[cand[part]]
        diffs -= queries[query[part]]
        diffs *= diffs
        exact[part] = np.cumsum(diffs, axis=1, out=diffs)[:, -1]
    order = np.lexsort((key_rank[cand], exact, query))
    query, cand, exact = query[order], cand[order], exact[order]
    nth = np.arange(len(query)) - np.searchsorted(query, query)
    best = nth < kk[query]
    return query[best], cand[best], exact[best]


def grid_cells(
    rows: DataFrame,
    probes: DataFrame,
    block_rows: int = BLOCK_ROWS,
    block_queries: int = BLOCK_QUERIES,
    probe_cols: tuple[str, ...] = (),
    bounded_lists: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Cut rows ``(_list, _id, _sort, _v)`` and probes ``(_q, _qv, _list)``
    into cells keyed ``(_list, _rb, _qb)``: each list's rows in blocks of at
    most ``block_rows`` and its probing queries in blocks of at most
    ``block_queries``; every query block meets every row block of the list.

    Block counts come from per-list counts computed and joined in by Spark
    (one row per list), so nothing is collected. With ``bounded_lists`` the
    caller vouches that the lists are few (one list, or a size-checked
    centroid table) and the count table is broadcast; otherwise it is joined
    by a shuffle, so any number of lists works.
    """
    n_rows = rows.groupBy("_list").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("_nr"))
    n_queries = probes.groupBy("_list").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_queries)).cast("int").alias("_nq")
    )
    grid = n_rows.join(n_queries, "_list")
    if bounded_lists:
        grid = F.broadcast(grid)
    row_cells = (
        rows.join(grid, "_list")
        .withColumn("_rb", F.pmod(F.xxhash64("_id"), F.col("_nr")).cast("int"))
        .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_nq") - 1)))
        .select("_list", "_rb", "_qb", "_id", "_sort", "_v")
    )
    query_cells = (
        probes.join(grid, "_list")
        .withColumn("_qb", F.pmod(F.xxhash64("_q"), F.col("_nq")).cast("int"))
        .withColumn("_rb", F.explode(F.sequence(F.lit(0), F.col("_nr") - 1)))
        .select("_list", "_rb", "_qb", "_q", "_qv", *probe_cols)
    )
    return query_cells, row_cells


def block_search(
    rows: DataFrame,
    probes: DataFrame,
    k: int,
    exclude_self: bool = False,
    block_rows: int = BLOCK_ROWS,
    block_queries: int = BLOCK_QUERIES,
    per_list: bool = False,
) -> DataFrame:
    """Top-``k`` rows per query over the rows of the lists each query probes.
    With ``per_list`` the top ``k`` is kept per (query, list) instead, with a
    ``_list`` column, so callers can merge any subset of the probed lists.

    ``rows``: ``(_list, _id, _v)`` and optionally ``_sort``, the tie-break
    key (default ``_id``); ``probes``: ``(_q, _qv, _list)``, one row per
    (query, probed list). Returns ``(_q, rank, _id, distance)``. With
    ``exclude_self`` a row whose ``_id`` equals the query's ``_q`` is skipped.
    """
    if "_sort" not in rows.columns:
        rows = rows.withColumn("_sort", F.col("_id"))
    q_type = probes.schema["_q"].dataType
    id_type = rows.schema["_id"].dataType
    sort_type = rows.schema["_sort"].dataType
    query_cells, row_cells = grid_cells(rows, probes, block_rows, block_queries)

    out_schema = T.StructType(
        [
            T.StructField("_q", q_type, True),
            T.StructField("_list", rows.schema["_list"].dataType, True),
            T.StructField("_id", id_type, True),
            T.StructField("_sort", sort_type, True),
            T.StructField("distance", T.DoubleType(), True),
        ]
    )

    def _cell(qpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or rpdf.empty:
            return pd.DataFrame({c: pd.Series([], dtype=object) for c in ("_q", "_list", "_id", "_sort")}
                                | {"distance": pd.Series([], dtype="float64")})
        qkeys = qpdf["_q"].to_numpy()
        rkeys = rpdf["_id"].to_numpy()
        skeys = rpdf["_sort"].to_numpy()
        query, row, distance = nearest_in_block(
            stack(qpdf["_qv"]),
            stack(rpdf["_v"]),
            skeys.astype(str) if sort_type == T.StringType() else skeys,
            k,
            exclude_self=exclude_self,
            query_keys=qkeys.astype(str) if exclude_self else None,
            row_ids=rkeys.astype(str) if exclude_self else None,
        )
        lst = rpdf["_list"].iloc[0]
        return pd.DataFrame(
            {
                "_q": pd.Series(qkeys[query].tolist(), dtype=object),
                "_list": pd.Series([lst] * len(query), dtype=object),
                "_id": pd.Series(rkeys[row].tolist(), dtype=object),
                "_sort": pd.Series(skeys[row].tolist(), dtype=object),
                "distance": pd.Series(distance, dtype="float64"),
            }
        )

    cells = (
        query_cells.groupBy("_list", "_rb", "_qb")
        .cogroup(row_cells.groupBy("_list", "_rb", "_qb"))
        .applyInPandas(_cell, out_schema)
    )
    return best_ranked(cells, k, per_list)


def packed(df: DataFrame, vec_col: str, size: int) -> DataFrame:
    """``df`` in blocks of at most ``size`` rows, written as one row each: the vectors as
    the bytes of a matrix, every other column as an array."""

    def pack(batches):
        import pyarrow as pa

        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                columns = []
                for name, column in zip(part.schema.names, part.columns):
                    if name == vec_col:
                        if column.null_count or len(set(column.value_lengths().to_pylist())) > 1:
                            raise ValueError("vectors differ in dimension or are missing")
                        flat = column.flatten().to_numpy(zero_copy_only=False)
                        columns.append(pa.array([flat.tobytes()], pa.binary()))
                    else:
                        columns.append(pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), column))
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    schema = T.StructType([
        T.StructField(f.name, T.BinaryType() if f.name == vec_col else T.ArrayType(f.dataType)) for f in df.schema
    ])
    return materialize(df.mapInArrow(pack, schema), "vector_blocks")


def scan_blocks(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = False,
    block_rows: int = BLOCK_ROWS,
    block_queries: int = BLOCK_QUERIES,
    per_list: bool = False,
) -> DataFrame:
    """Top-``k`` rows per query over all rows, or with lists over those of the lists that
    the query names.

    ``rows``: ``(_id, _sort, _v)`` and, with lists, ``_list``; ``queries``: ``(_q, _qv)``
    and then ``_lists``, an array. Returns and options as in ``block_search``.
    """
    listed = "_lists" in queries.columns
    if listed:  # blocks of few lists each; a large list spreads over several tasks
        rows = rows.repartitionByRange("_list", F.xxhash64("_id")).sortWithinPartitions("_list")
    kinds = {c: "<f4" if df.schema[c].dataType.elementType == T.FloatType() else "<f8" for df, c in ((rows, "_v"), (queries, "_qv"))}
    blocks, row_blocks = packed(queries, "_qv", block_queries), packed(rows, "_v", block_rows)
    groups = max(1, math.ceil(blocks.count() / QUERY_BLOCKS_PER_TASK))
    blocks = blocks.repartition(groups).withColumn("_block", F.monotonically_increasing_id())
    # Each query's rows are shared between just enough tasks to keep all cores busy.
    shares = math.ceil(3 * rows.sparkSession.sparkContext.defaultParallelism / groups)
    cells = row_blocks.coalesce(shares).hint("shuffle_replicate_nl").crossJoin(blocks)

    def search(batches):
        import pyarrow as pa

        held = {}
        for block, hits in searched(batches):
            if per_list:
                yield hits.drop_columns("_row")
                continue
            found = held.setdefault(block, [])
            found.append(hits)
            if sum(h.num_rows for h in found[1:]) > max(HITS_AT_ONCE, found[0].num_rows):
                held[block] = [k_best(pa.concat_batches(found))]
        for found in held.values():
            yield k_best(pa.concat_batches(found)).drop_columns("_row")

    def k_best(hits):
        import pyarrow as pa
        import pyarrow.compute as pc

        hits = hits.take(pc.sort_indices(hits, [(c, "ascending") for c in ("_row", "distance", "_sort")]))
        row = hits["_row"].to_numpy()
        return hits.filter(pa.array(np.arange(len(row)) - np.searchsorted(row, row) < k))

    def searched(batches):
        """The hits of each cell, with the number of its query block and each query's place in it."""
        import pyarrow as pa
        import pyarrow.compute as pc

        def matrix(cell, name, n):
            return np.frombuffer(cell[name].as_buffer(), kinds[name]).reshape(n, -1).astype(np.float64)

        for batch in batches:
            for i in range(batch.num_rows):
                cell = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
                keys, ids, sorts = (cell[name].values for name in ("_q", "_id", "_sort"))
                qs, vs = matrix(cell, "_qv", len(keys)), matrix(cell, "_v", len(ids))
                place = np.empty(len(ids), np.int64)
                place[pc.sort_indices(sorts).to_numpy()] = np.arange(len(ids))
                same = pa.concat_arrays([keys.cast(pa.string()), ids.cast(pa.string())]).dictionary_encode("encode").indices.to_numpy()
                parts = [(0, np.arange(len(keys)), slice(0, len(ids)))]
                if listed:
                    lists, asked = cell["_list"].values.to_numpy(), cell["_lists"].values
                    number = np.repeat(np.arange(len(keys)), asked.value_lengths().to_numpy())
                    asked = asked.flatten().to_numpy()
                    edges = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1], True])
                    parts = [(lists[a], number[asked == lists[a]], slice(a, b)) for a, b in zip(edges, edges[1:])]
                for number, which, part in parts:
                    query, row, distance = nearest_in_block(
                        qs[which], vs[part], place[part], k, exclude_self=exclude_self,
                        query_keys=same[which], row_ids=same[len(keys) :][part],
                    )
                    row = pa.array(row + part.start)
                    yield cell["_block"].as_py(), pa.RecordBatch.from_arrays(
                        [keys.take(pa.array(which[query])), pa.array(np.full(len(query), number), pa.int32()), ids.take(row),
                         sorts.take(row), pa.array(distance), pa.array(which[query])],
                        names=["_q", "_list", "_id", "_sort", "distance", "_row"],
                    )

    schema = T.StructType([T.StructField("_q", queries.schema["_q"].dataType), T.StructField("_list", T.IntegerType())])
    for name in ("_id", "_sort"):
        schema.add(name, rows.schema[name].dataType)
    return best_ranked(cells.mapInArrow(search, schema.add("distance", T.DoubleType())), k, per_list)


def best_ranked(hits: DataFrame, k: int, per_list: bool = False) -> DataFrame:
    """The ``k`` best of all cells' hits per query, or per query and list."""
    keys = ["_q", "_list"] if per_list else ["_q"]
    w = Window.partitionBy(*keys).orderBy(F.col("distance").asc(), F.col("_sort").asc())
    ranked = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    if per_list:
        return ranked.select("_q", "_list", "rank", "_id", "_sort", "distance")
    return ranked.select("_q", "rank", "_id", "distance")


def pairs_within(
    df: DataFrame,
    max_sq_dist: float,
    id_col: str = "id",
    vec_col: str = "embedding",
    seed: int = 7,
    dims: int | None = None,
    block_rows: int = BLOCK_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """All unordered pairs of distinct rows whose squared L2 distance is at
    most ``max_sq_dist``: ``(id_a, id_b, distance_sq)`` with ``id_a < id_b``.

    Rows are placed in a grid of cells on ``dims`` fixed random orthonormal
    projections (by default 1 up to 20 thousand rows, 2 up to 2 million, 3
    beyond: more cells cut the comparisons but cost per-cell overhead),
    cells as wide as the distance bound ``r``: two rows within
    ``r`` differ by at most ``r`` on every projection, so they sit in the same
    or adjacent cells. Each row probes its own cell (pairs kept once, by id
    order) and half of the adjacent ones (the other half finds it from the
    other side). Cells play the role of lists in the block grid, so a crowded
    cell is cut into bounded cells too. The result is exact.
    """
    radius = math.sqrt(max_sq_dist)
    width = radius * (1.0 + 1e-9) + 1e-12
    df = df.where(F.col(vec_col).isNotNull())
    stats = df.select(F.size(vec_col).alias("n")).agg(F.max("n").alias("dim"), F.count(F.lit(1)).alias("rows")).first()
    dim = stats["dim"] if stats["dim"] and stats["dim"] > 0 else None
    if dims is None:
        dims = 1 if stats["rows"] <= 20_000 else (2 if stats["rows"] <= 2_000_000 else 3)
    id_type = df.schema[id_col].dataType
    if dim is None:
        return df.sparkSession.createDataFrame(
            [], T.StructType([T.StructField("id_a", id_type), T.StructField("id_b", id_type),
                              T.StructField("distance_sq", T.DoubleType())])
        )
    dims = max(1, min(dims, int(dim)))
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((int(dim), dims)))
    vec = F.col(vec_col).cast("array<double>")
    coords = []
    for j in range(dims):
        proj = F.aggregate(
            F.zip_with(vec, F.array(*[F.lit(float(x)) for x in basis[:, j]]), lambda a, b: a * b),
            F.lit(0.0).cast("double"),
            lambda acc, x: acc + x,
        )
        coords.append(F.floor(proj / F.lit(width)).alias(f"_c{j}"))
    cells = df.select(F.col(id_col).alias("_id"), vec.alias("_v"), *coords)

    def key(offset: tuple[int, ...]) -> F.Column:
        return F.concat_ws(":", *[(F.col(f"_c{j}") + F.lit(o)).cast("string") for j, o in enumerate(offset)])

    # Own cell, plus the adjacent cells whose first non-zero offset is +1.
    offsets = [o for o in itertools.product((-1, 0, 1), repeat=dims) if next((x for x in o if x), 1) > 0]
    rows = cells.select(key((0,) * dims).alias("_list"), "_id", F.col("_id").alias("_sort"), "_v")
    probes = cells.select(
        F.col("_id").alias("_q"),
        F.col("_v").alias("_qv"),
        F.explode(F.array(*[F.struct(key(o).alias("k"), F.lit(not any(o)).alias("same")) for o in offsets])).alias(
            "_p"
        ),
    ).select("_q", "_qv", F.col("_p.k").alias("_list"), F.col("_p.same").alias("_same"))
    query_cells, row_cells = grid_cells(rows, probes, block_rows, block_queries, probe_cols=("_same",),
                                        bounded_lists=False)
    id_type = df.schema[id_col].dataType
    out_schema = T.StructType(
        [
            T.StructField("id_a", id_type, True),
            T.StructField("id_b", id_type, True),
            T.StructField("distance_sq", T.DoubleType(), True),
        ]
    )

    def _cell(qpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        out_a, out_b, out_d = [], [], []
        if not qpdf.empty and not rpdf.empty:
            qs, rs = stack(qpdf["_qv"]), stack(rpdf["_v"])
            qkeys, rkeys = qpdf["_q"].to_numpy(), rpdf["_id"].to_numpy()
            same = qpdf["_same"].to_numpy()
            approx, margin = approx_sq_dist(qs, rs)
            for i in range(len(qkeys)):
                cand = np.nonzero(approx[i] <= max_sq_dist + 2.0 * margin[i])[0]
                if cand.size == 0:
                    continue
                exact = exact_sq_dist(qs[i], rs[cand])
                for j, d in zip(cand, exact):
                    a, b = qkeys[i], rkeys[j]
                    if d > max_sq_dist or a == b or (same[i] and not a < b):
                        continue
                    lo, hi = (a, b) if a < b else (b, a)
                    out_a.append(lo)
                    out_b.append(hi)
                    out_d.append(float(d))
        return pd.DataFrame(
            {
                "id_a": pd.Series(out_a, dtype=object),
                "id_b": pd.Series(out_b, dtype=object),
                "distance_sq": pd.Series(out_d, dtype="float64"),
            }
        )

    return (
        query_cells.groupBy("_list", "_rb", "_qb")
        .cogroup(row_cells.groupBy("_list", "_rb", "_qb"))
        .applyInPandas(_cell, out_schema)
    )


def knn_join(
    collection: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "id",
    vec_col: str = "embedding",
    query_key: str = "request_id",
    query_vec: str = "query_vector",
    exclude_self: bool = False,
    share_vectors: bool = True,
    sort_col: str | None = None,
    block_rows: int = BLOCK_ROWS,
    block_queries: int = BLOCK_QUERIES,
    prune_above_rows: int | None = PRUNE_ABOVE_ROWS,
) -> DataFrame:
    """Exact k nearest collection rows for every query:
    ``(query_key, rank, id, distance)``, rank 1..k, fewer when the collection
    is smaller. Vectors must be valid (same dimension, finite). Ties go to
    the smaller ``sort_col`` (default the id) in its own order.

    With ``share_vectors`` the search runs once per distinct query vector and
    the hits are joined back to every query holding it, so a query repeated by
    many requests costs one search. With ``prune_above_rows`` set, larger
    collections are grouped into lists around sampled centroids and searched
    with list bounds (``ivf.pruned_knn``), still exactly; worth it when the
    vectors form tight, well separated clusters.
    """
    if prune_above_rows is not None and collection.count() > prune_above_rows:
        from textvec.operators.ivf import assign_lists, default_nlist, pruned_knn, sample_centroids

        n = collection.count()
        cents = materialize(sample_centroids(collection, default_nlist(n), vec_col, id_col), "knn_centroids")
        indexed = assign_lists(collection, cents, vec_col=vec_col)
        return pruned_knn(indexed, cents, queries, k, id_col, vec_col, query_key, query_vec, exclude_self, sort_col)
    rows = collection.select(
        F.col(id_col).alias("_id"), F.col(sort_col or id_col).alias("_sort"), F.col(vec_col).alias("_v")
    )
    qv = F.col(query_vec).cast("array<double>")
    if share_vectors and not exclude_self:
        keyed = queries.select(F.col(query_key).alias("_key"), F.md5(qv.cast("string")).alias("_q"), qv.alias("_qv"))
        distinct = keyed.groupBy("_q").agg(F.first("_qv").alias("_qv"))
        hits = scan_blocks(rows, distinct, k, False, block_rows, block_queries)
        return (
            keyed.select("_key", "_q")
            .join(hits, "_q")
            .select(F.col("_key").alias(query_key), "rank", F.col("_id").alias(id_col), "distance")
        )
    asked = queries.select(F.col(query_key).alias("_q"), F.col(query_vec).alias("_qv"))
    hits = scan_blocks(rows, asked, k, exclude_self, block_rows, block_queries)
    return hits.select(F.col("_q").alias(query_key), "rank", F.col("_id").alias(id_col), "distance")


def nearest_top_k(collection: DataFrame, vector: list[float], k: int = 10, id_col: str = "id",
                  vec_col: str = "embedding") -> DataFrame:
    """The ``k`` collection rows nearest one vector, nearest first, ties by id:
    ``(rank, id, distance)``. A distributed top-k (each task keeps its best k)."""
    from textvec.functions.vectors import l2_distance

    q = F.array(*[F.lit(float(x)) for x in vector])
    scored = collection.select(F.col(id_col).alias(id_col), l2_distance(vec_col, q).alias("distance"))
    top = scored.orderBy(F.col("distance").asc(), F.col(id_col).asc()).limit(k)
    w = Window.orderBy(F.col("distance").asc(), F.col(id_col).asc())
    return top.select(F.row_number().over(w).alias("rank"), id_col, "distance")
