"""Near duplicates among embeddings by an exact metric range join.

Pivots cut each label's vectors into cells: a vector lives in the cell of its nearest pivot. A neighbour within
distance r can live in another cell only if the plane between the two pivots is at most r away (triangle inequality), so the
vector is copied to exactly those cells. Every cell is then compared by itself, and cells with too many rows are
cut into pairs of blocks. Equal vectors are compared once.

More pivots save comparisons but make copies. How many of each depends on how the vectors lie, so a sample decides the number of pivots
for each label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.graph import connected_components, split_hot_cells
from starmart.llm.simhash import spanning_forest
from starmart.llm.tables import keep

SAMPLE = 20_000
PIVOTS = 64
BLOCK_ROWS = 8000
# Moving a copy of a vector to a cell takes about as long as comparing it with this many others.
COPY_COST = 1000
COMPARED_AT_ONCE = 512


def unit_vectors(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def choose_pivots(x: np.ndarray, most: int) -> np.ndarray:
    """Farthest-first choice, which spreads pivots over the clusters."""
    chosen, gap = [0], np.linalg.norm(x - x[0], axis=1)
    while len(chosen) < min(most, len(x)) and gap.max() > 1e-6:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(x - x[chosen[-1]], axis=1))
    return x[chosen]


def reach(x: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each vector, and for every cell whether a vector within ``radius`` may live there."""
    square = np.maximum(0, (x ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * x @ pivots.T)
    home = square.argmin(axis=1)
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)[home]
    plane = (square - square.min(axis=1, keepdims=True)) / np.maximum(2 * apart, 1e-12)
    return home, (plane <= radius + 1e-9) | (np.arange(len(pivots)) == home[:, None])


def useful_pivots(x: np.ndarray, radius: float, rows: float) -> np.ndarray:
    """The first of the chosen pivots, as many as make the join of ``rows`` vectors like the sample ``x`` cheapest."""
    pivots, best, least = choose_pivots(x, PIVOTS), 1, np.inf
    for n in (1 << i for i in range(PIVOTS.bit_length())):
        home, near = reach(x, pivots[:n], radius)
        met = (np.bincount(home, minlength=near.shape[1]) * near.sum(axis=0)).sum() / len(x) ** 2  # share of all pairs compared
        cost = COPY_COST * near.sum() / len(x) + met * rows
        if cost < least:
            best, least = n, cost
    return pivots[:best]


def cells(distinct: DataFrame, radius: float) -> DataFrame:
    """Home cell and copies of every distinct vector: ``cell``, ``is_home``, ``id``, ``copies``, ``embedding``."""
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("label", "embedding").toPandas()
    # Vectors of different length never link, so they have pivots of their own.
    groups = sample.groupby([sample["label"], sample["embedding"].map(len)]) if len(sample) else []
    scale = distinct.count() / max(1, len(sample))
    pivots = {key: useful_pivots(unit_vectors(rows["embedding"]), radius, len(rows) * scale) for key, rows in groups}

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby([batch["label"], batch["embedding"].map(len)]):
                p = pivots.get(key)
                x = unit_vectors(rows["embedding"])
                p = x[:1] * 0 if p is None else p
                home, near = reach(x, p, radius)
                row, cell = np.nonzero(near)
                out = rows.iloc[row][["id", "copies", "embedding"]]
                yield out.assign(cell=[f"{key[0]}:{key[1]}:{c}" for c in cell], is_home=cell == home[row])

    return distinct.mapInPandas(placed, "cell string, is_home boolean, id long, copies long, embedding array<float>")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", embedding: str = "embedding", label: str = "label",
                 least_cosine: float = 0.93, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Direct links and component of every vector.

    Vectors link when their labels are equal and their cosine, in double precision, is at least ``least_cosine``. Vectors that are
    null, zero, or hold a null or non-finite component, and those without label or id, link with nothing. Ids are unique. Returns ``id_col``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest id reachable) and ``kept``. Other columns are not returned.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(embedding).cast("array<float>").alias("embedding"),
                          F.col(label).cast("string").alias("label"))
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    usable = finite & F.exists("embedding", lambda v: v != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    distinct = rows.filter(usable).groupBy("label", "embedding").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    distinct = keep(distinct, "vectors-distinct")
    placed = keep(cells(distinct.withColumnRenamed("first_id", "id"), float(np.sqrt(2 - 2 * least_cosine))), "vector-cells")
    units = split_hot_cells(placed.withColumn("cell", F.xxhash64("cell")), "cell", block_rows)

    def compare(unit: pd.DataFrame) -> pd.DataFrame:
        unit = unit.sort_values("id")
        found = []
        for _, rows in unit.groupby(unit["embedding"].map(len)):
            x, ids, homes = unit_vectors(rows["embedding"]), rows["id"].to_numpy(), np.flatnonzero(rows["is_home"])
            block, own, copies = rows["block"].to_numpy(), rows["home"].to_numpy(), rows["copies"].to_numpy()
            for home in np.split(homes, range(COMPARED_AT_ONCE, len(homes), COMPARED_AT_ONCE)):
                near = (x[home] @ x.T >= least_cosine) & (ids[home][:, None] != ids)
                near &= (block[home][:, None] != block) | own[home][:, None]
                i, j = np.nonzero(near)
                a, b = spanning_forest(ids[home][i], ids[j])
                found.append(pd.DataFrame({"id": ids[home], "links": near @ copies, "other": None}))
                found.append(pd.DataFrame({"id": a, "links": 0, "other": b}))
        return pd.concat(found).astype({"id": "int64", "links": "int64", "other": "Int64"})

    compared = keep(units.groupBy("unit").applyInPandas(compare, "id long, links long, other long"), "vector-links")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.filter("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = distinct.join(links, distinct["first_id"] == links["id"], "left").drop("id").join(groups, F.col("first_id") == F.col("node"), "left")
    named = keep(named.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                              F.coalesce("component", "first_id").alias("component_id")), "vectors-named")
    found = rows.filter(usable).join(named, ["label", "embedding"]).select("id", "n_links", "component_id")
    alone = rows.filter(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
