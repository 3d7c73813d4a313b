"""From shared hash keys to groups of similar items, without listing all pairs.

Items (nodes) that share a key are candidates. Each carries a packed MinHash
signature, compared before anything else is fetched. Within a key, every node is
first compared with the first and the previous one in signature order only; those
links merge most of a large group, and are all that a key of up to three nodes has. In
larger ones, nodes that still share no component are compared in blocks of bounded
size, so no link between different groups is lost and no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textvec.session import materialize, shared_dir

#: The most shingles that a part of a key's nodes holds on average; a node counts as
#: ``ROW_WEIGHT`` besides its shingles, which bounds the nodes of a part as well.
BLOCK_WEIGHT, ROW_WEIGHT = 2_000_000, 1_000
#: Comparing every node with the first and the previous one covers all pairs of so many.
FEW = 3


def jaccard_at_least(a: Column, b: Column, percent: int) -> Column:
    """Whether two arrays of distinct shingles share ``percent`` of their union."""
    both = F.size(F.array_intersect(a, b)).cast("long")
    return both * 100 >= (F.size(a) + F.size(b) - both) * percent


def different_symbols(a: Column, b: Column, longs: int, bits: int) -> Column:
    """In how many symbols of 8 or 16 ``bits`` two signatures packed in ``longs`` numbers differ."""
    low = sum((2 ** (bits - 1) - 1) << at for at in range(0, 64 - bits, bits))  # all bits but the first of all symbols but the last
    first = sum(1 << (at + bits - 1) for at in range(0, 64 - bits, bits))
    total = F.lit(0)
    for i in range(longs):
        v = a[i].bitwiseXOR(b[i])
        differ = (v.bitwiseAND(F.lit(low)) + F.lit(low)).bitwiseOR(v).bitwiseAND(F.lit(first))  # a carry marks each symbol that is not 0
        total = total + F.bit_count(differ) + (F.shiftrightunsigned(v, 64 - bits) != 0).cast("int")
    return total


def shared_keys(keyed: DataFrame) -> DataFrame:
    """Of rows (key, node), those whose key has two different nodes at least. The
    rows are shuffled once; the count and the join read the same shuffle."""
    dealt = keyed.repartition("key")
    shared = dealt.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    return dealt.join(shared.select("key"), "key").select("key", "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node in ``links`` (a, b), where component is
    the smallest node reachable.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest of them, until nothing changes. All of it stays in DataFrames; each
    round is written to the checkpoint folder.
    """
    shared_dir(links.sparkSession)
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).filter("node > up")
    pairs = pairs.distinct().checkpoint()
    state = None
    while True:
        new = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
        both = pairs.union(pairs.select(F.col("up").alias("node"), F.col("node").alias("up")))
        least = both.groupBy("node").agg(F.least(F.min("up"), F.col("node")).alias("root"))
        large = both.filter("up > node").join(least, "node").select(F.col("up").alias("node"), F.col("root").alias("up"))
        large = large.filter("node > up").distinct()
        roots = large.groupBy("node").agg(F.min("up").alias("root"))
        pairs = (
            large.join(roots, "node").select(F.col("up").alias("node"), F.col("root").alias("up"))
            .union(roots.select("node", F.col("root").alias("up")))
            .filter("node > up").distinct().checkpoint()
        )
    tops = pairs.select(F.col("up").alias("node")).distinct()
    return pairs.select("node", F.col("up").alias("component")).union(tops.select("node", F.col("node").alias("component")))


class Block:
    """Rows (key, first, second, part, node, component, signature) that one task compares:
    those of one part of a key's nodes, or of two parts with each other."""

    def __init__(self, table, symbol_bits: int, most_different: int):
        component = table.column("component").to_numpy()
        labels, counts = np.unique(component, return_counts=True)
        small = component != labels[counts.argmax()]
        self.first_small = len(small) - int(small.sum())
        self.table = table.take(np.argsort(small, kind="stable"))  # the largest component first
        column = lambda name: self.table.column(name).combine_chunks()
        self.column, self.most_different = column, most_different
        self.node, self.part = column("node").to_numpy(), column("part").to_numpy()
        self.label = column("component").to_numpy().copy()
        self.symbols = column("signature").flatten().to_numpy().view(f"uint{symbol_bits}").reshape(len(self.node), -1)
        self.across = table.column("first")[0] != table.column("second")[0]

    def close(self):
        """(i, others): every row outside the largest component with the close rows of
        other components before it."""
        by_place = np.ascontiguousarray(self.symbols.T)
        for i in range(self.first_small, len(self.node)):
            different = (by_place[:, :i] != by_place[:, i : i + 1]).sum(axis=0, dtype=np.uint8)
            near = (different <= self.most_different) & (self.label[:i] != self.label[i])
            if self.across:
                near &= self.part[:i] != self.part[i]
            others = np.flatnonzero(near)
            if len(others):
                yield i, others


def rows_with_partner(table, symbol_bits: int, most_different: int, keys_of):
    """The rows of a block with a close one in another component. With ``keys_of``, which
    gives the keys of signatures, a pair counts only under the first key that it shares."""
    block = Block(table, symbol_bits, most_different)
    found = np.zeros(len(block.node), dtype=bool)
    keys = None if keys_of is None else keys_of(block.symbols.astype(np.uint64)).view(np.int64)
    here = table.column("key")[0].as_py()
    for i, others in block.close():
        if keys is not None:
            first = (keys[others] == keys[i]).argmax(axis=1)
            others = others[keys[i][first] == here]
        found[others] = True
        found[i] |= len(others) > 0
    return block.table.filter(found)


def links_in_block(table, percent: int, symbol_bits: int, most_different: int):
    """Of a block's rows with their shingles, links (a, b) that join all components which any link would join."""
    import pyarrow as pa

    block = Block(table, symbol_bits, most_different)
    values, where = np.unique(block.column("shingles").flatten().to_numpy(), return_inverse=True)
    sizes = block.column("shingles").value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    held, label, links = np.zeros(len(values), dtype=bool), block.label, []
    for i, others in block.close():
        each = sizes[others]
        begin = np.cumsum(each) - each
        held[where[starts[i] : starts[i] + sizes[i]]] = True
        both = np.add.reduceat(held[where[np.repeat(starts[others] - begin, each) + np.arange(each.sum())]], begin, dtype=np.int64)
        held[where[starts[i] : starts[i] + sizes[i]]] = False
        for j in others[both * 100 >= (each + sizes[i] - both) * percent]:
            if label[j] != label[i]:
                links.append((block.node[i], block.node[j]))
                label[label == label[j]] = label[i]
    a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def links_within_keys(
    filed: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int, symbol_bits: int, most_different: int, keys_of,
) -> DataFrame:
    """Links (a, b) between different components of nodes that share a key with more than ``FEW``.

    ``filed`` has (key, node, signature), ``nodes`` has (node, n, component). The
    nodes of a key are compared in one block, or, if they are too many, in a grid of
    blocks. Keys within one component are left out before signatures are read, and
    signatures are compared before sets are, so only what is needed is moved, and
    only links leave a block.
    """
    parts = filed.select("key", "node").join(nodes, "node").groupBy("key").agg(
        F.ceil(F.sum(F.col("n") + ROW_WEIGHT) / BLOCK_WEIGHT).cast("int").alias("parts"),
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"),
    ).filter(F.col("low") < F.col("high")).filter(F.col("size") > FEW)
    parts = materialize(parts.select("key", "parts"), "keys_of_several_components")
    blocks = (
        filed.join(parts, "key").join(nodes.select("node", "component"), "node")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("key", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                "part", "node", "component", "signature")
    )
    search = lambda table: rows_with_partner(table, symbol_bits, most_different, keys_of)
    compare = lambda table: links_in_block(table, percent, symbol_bits, most_different)
    near = materialize(blocks.groupBy("key", "first", "second").applyInArrow(search, blocks.schema), "unmerged_nodes")
    return near.join(sets, "node").groupBy("key", "first", "second").applyInArrow(compare, "a long, b long")


def links_in_order(filed: DataFrame, sets: DataFrame, percent: int, close: Callable[[Column, Column], Column]) -> DataFrame:
    """Links (a, b) of nodes with the first and the previous one of a key in signature order.
    A node is compared so under one of its keys, and under each where it is among the first ``FEW``."""
    order, other = Window.partitionBy("key").orderBy("signature", "node"), F.struct("node", "signature")
    near = lambda name: F.when(
        (F.col("node") != F.col(f"{name}.node")) & close(F.col("signature"), F.col(f"{name}.signature")), F.col(f"{name}.node")
    )
    early = lambda name: F.collect_set(F.when(F.col("nth") <= FEW, near(name)))  # one for each key of the node at most
    pairs = (
        filed.withColumn("first", F.first(other).over(order)).withColumn("previous", F.lag(other).over(order))
        .withColumn("nth", F.row_number().over(order)).groupBy(F.col("node").alias("a"))
        .agg(F.array(F.min(near("first")), F.min(near("previous"))).alias("one"), early("first").alias("firsts"), early("previous").alias("others"))
        .select("a", F.explode(F.array_distinct(F.array_compact(F.concat("one", "firsts", "others")))).alias("b"))
    )
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(jaccard_at_least(F.col("a_set"), F.col("b_set"), percent)).select("a", "b")


def linked_nodes(
    filed: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, longs: int, symbol_bits: int,
    most_different: int, keys_of: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame | None:
    """Rows (node, component) of the nodes linked with another; None if there are none.

    ``filed`` has (key, node, signature) for keys of several nodes, written before. A
    signature is ``longs`` numbers of symbols of ``symbol_bits``; nodes whose signatures
    differ in more than ``most_different`` symbols are not compared further.
    ``sets_of`` gives the full sets (node, shingles) of a table of nodes, on which
    every link is confirmed. ``keys_of`` gives the keys of signatures, if they follow
    from them, and saves comparing a pair under each key that it shares.
    """
    close = lambda a, b: different_symbols(a, b, longs, symbol_bits) <= most_different
    if filed.isEmpty():
        return None
    sets = sets_of(filed.select("node").distinct()).withColumn("n", F.size("shingles"))
    sets = materialize(sets, "candidate_sets")
    links = materialize(links_in_order(filed, sets, percent, close), "links")
    nodes, labels = sets.select("node", "n"), None
    if not links.isEmpty():
        labels = materialize(connected_components(links), "components")
        nodes = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    else:
        nodes = nodes.withColumn("component", F.col("node"))
    more = materialize(links_within_keys(filed, nodes, sets, percent, symbol_bits, most_different, keys_of), "links")
    return labels if more.isEmpty() else materialize(connected_components(links.union(more)), "components")
