"""Grouping of links: hot-cell splitting for similarity joins, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import keep

# A table of at most this many hot cells is broadcast (two longs a row); a longer one is joined by shuffle.
BROADCAST_ROWS = 100_000


def split_hot_cells(rows: DataFrame, cell: str, block_rows: int) -> DataFrame:
    """Cut cells with more than ``block_rows`` rows into blocks and deal out every pair of blocks.

    Returns ``rows`` with ``unit``, which replaces the cell as the group to compare within, and
    ``block``. Two rows of one cell meet in at least one unit, and no unit holds many more than
    ``2 * block_rows`` rows, however many rows a cell has. Rows of different blocks meet in
    exactly one unit; those of the same block meet in every unit of that block, but only the unit
    with ``home`` set is meant to compare them.
    """
    hot = rows.groupBy(cell).count().filter(F.col("count") > block_rows)
    hot = keep(hot.select(cell, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")), "hot-cells")
    n_hot = hot.count()
    if not n_hot:
        return rows.withColumns({"unit": F.col(cell), "block": F.lit(0), "home": F.lit(True)})
    marked = rows.join(F.broadcast(hot) if n_hot <= BROADCAST_ROWS else hot, cell, "left")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.floor(F.rand(7) * blocks).cast("int")
    marked = keep(marked.withColumns({"blocks": blocks, "block": own}), "cell-blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = marked.withColumn("other", other)
    low, high = F.least("block", "other"), F.greatest("block", "other")
    unit = F.when(F.col("blocks") == 1, F.col(cell)).otherwise(F.xxhash64(cell, low, high))
    return dealt.withColumns({"unit": unit, "home": F.col("block") == F.col("other")}).drop("blocks", "other")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two long columns, ``a`` and ``b``. Returns ``node`` and ``component``, one row per
    node that occurs in a link. Each round lets every node follow the neighbour (or itself) that a
    hash ranks first and contracts the graph along these choices, which removes a constant share of
    the nodes whatever the graph's shape. All state is in tables; no component is gathered anywhere.
    """
    both = links.filter("a <> b").select("a", "b").union(links.filter("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = keep(both.distinct(), "links")
    steps = []
    while not edges.isEmpty():
        def rank(node, salt=len(steps)):
            return F.struct(F.xxhash64(F.lit(salt), node).alias("rank"), F.col(node).alias("node"))

        first = edges.groupBy("a").agg(F.min(rank("b")).alias("best"))
        chosen = F.least("best", rank("a"))["node"]
        step = keep(first.select(F.col("a").alias("node"), chosen.alias("parent")), "component-steps")
        steps.append(step)
        left = edges.join(step.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
        right = keep(left.select("pa", "b"), "links").join(step.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
        edges = keep(right.filter("pa <> pb").select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps.pop()
    while steps:
        above = roots.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        joined = steps.pop().join(above, "parent", "left")
        roots = keep(joined.select("node", F.coalesce("root", "parent").alias("parent")), "component-steps")
    smallest = keep(roots.groupBy("parent").agg(F.min("node").alias("component")), "component-names")
    return roots.join(smallest, "parent").select("node", "component")
