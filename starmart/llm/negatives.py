"""Hard negatives: for an anchor and each of its closest vectors of the same label, the closest ones of other labels just below.

Scores are integer inner products. Anchors and all rows meet in blocks. Each pair of blocks reports, per anchor, only what can
still be part of the result: its best few positives, and in a second pass its best few negatives under each positive. The
reports are shuffled by anchor and sorted by descending score and id, so a single pass over the stream finds all results: a positive
opens a window, and the negatives that follow fill the open windows. No anchor's candidates are ever held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import keep

ROWS_IN_BLOCK = 16_384
ANCHORS_IN_BLOCK = 4_096
ANCHORS_AT_ONCE = 256
# Products of vectors up to this squared length are exact in double precision.
LONGEST = float(2 ** 53)
NOTHING = -np.inf


def best(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and column of each row's highest scores, one after the other; the leftmost of equal ones first. Overwrites ``scores``."""
    rows = np.arange(len(scores))
    for _ in range(count if scores.size else 0):
        at = scores.argmax(axis=1)
        found = scores[rows, at] > NOTHING
        if not found.any():
            return
        yield rows[found], at[found]
        scores[rows, at] = NOTHING


def usable_rows(vectors: DataFrame, id_col: str, embedding: str, label: str, scale: int) -> DataFrame:
    """One row per id with its label and scaled integer vector."""
    finite = F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                          F.col(embedding).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale).cast("double")))
    short = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v) < LONGEST
    return rows.filter(short).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def in_blocks(rows: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int):
    """Group rows and anchors so that every anchor meets every row in exactly one group."""
    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = rows.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    anchors = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
    return anchors.groupBy("row_block", "anchor_block").cogroup(rows.groupBy("row_block", "anchor_block"))


def scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame, np.ndarray, np.ndarray]]:
    """Anchors, rows by ascending id, their scores and whether labels agree, for a bounded number of anchors at a time.

    Vectors of different length have no score, so they meet in no result.
    """
    rows = rows.sort_values("id")
    for size, alike in rows.groupby(rows["vector"].map(len)):
        x, labels = np.stack(alike["vector"].to_numpy()), alike["label"].to_numpy()
        same_size = anchors[anchors["vector"].map(len) == size]
        for at in range(0, len(same_size), ANCHORS_AT_ONCE):
            some = same_size.iloc[at:at + ANCHORS_AT_ONCE]
            yield some, alike, np.stack(some["vector"].to_numpy()) @ x.T, some["label"].to_numpy()[:, None] == labels


CANDIDATES = "anchor_id long, score long, is_negative boolean, id long"


def candidates(anchors: pd.DataFrame, rows: pd.DataFrame, at: tuple[np.ndarray, np.ndarray], scores: np.ndarray, negative: bool) -> pd.DataFrame:
    return pd.DataFrame({"anchor_id": anchors["id"].to_numpy()[at[0]], "score": scores[at].astype(np.int64), "is_negative": negative,
                         "id": rows["id"].to_numpy()[at[1]]})


EMPTY = pd.DataFrame({"anchor_id": [], "score": [], "is_negative": [], "id": []}).astype({"is_negative": bool})


def mine(vectors: DataFrame, is_anchor: Column | str, id_col: str = "vec_id", embedding: str = "embedding", label: str = "label",
         positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
         rows_in_block: int = ROWS_IN_BLOCK, anchors_in_block: int = ANCHORS_IN_BLOCK) -> DataFrame:
    """Hard negatives of every anchor.

    An anchor's positives are the ``positives`` best-scoring other rows of its label. For each of them, up to ``negatives`` rows of other
    labels are returned that score at most as high and at least ``least_percent`` percent of it, the best first. Ties go to the smaller id.
    A score is the inner product of the vectors, each component times ``scale`` and rounded down.

    ``is_anchor`` is a condition on the column ``id``. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without id, label or vector, with a null or non-finite component, or with a scaled
    squared length of 2**53 or more take no part. Of rows that share an id, the one with the smallest label and vector counts.
    """
    rows = keep(usable_rows(vectors, id_col, embedding, label, scale), "negatives-vectors")
    anchors = keep(rows.filter(is_anchor), "negatives-anchors")
    blocks = [max(1, -(-rows.count() // rows_in_block)), max(1, -(-anchors.count() // anchors_in_block))]

    def closest(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [EMPTY]
        for some, alike, scores, same in scored(anchors, rows):
            same &= some["id"].to_numpy()[:, None] != alike["id"].to_numpy()
            found += [candidates(some, alike, at, scores, False) for at in best(np.where(same, scores, NOTHING), positives)]
        return pd.concat(found)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = in_blocks(rows, anchors, *blocks).applyInPandas(closest, CANDIDATES)
    near = keep(near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives).drop("place"), "negatives-positives")
    windows = near.groupBy("anchor_id").agg(F.collect_set("score").alias("windows"))  # at most ``positives`` scores
    opened = anchors.join(windows.withColumnRenamed("anchor_id", "id"), "id")

    def below(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [EMPTY]
        for some, alike, scores, same in scored(anchors, rows):
            for turn in range(positives):
                top = np.array([w[turn] if turn < len(w) else -1 for w in some["windows"]], np.int64)
                low = -(-least_percent * top // 100)
                fits = ~same & (scores <= top[:, None]) & (scores >= low[:, None])
                found += [candidates(some, alike, at, scores, True) for at in best(np.where(fits, scores, NOTHING), negatives)]
        return pd.concat(found).drop_duplicates()

    far = in_blocks(rows, opened, *blocks).applyInPandas(below, CANDIDATES)

    def fill_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row.anchor_id != anchor:
                    anchor, windows = row.anchor_id, []
                if not row.is_negative:
                    windows.append([row.id, row.score, 0])
                    continue
                windows = [w for w in windows if w[2] < negatives and least_percent * w[1] <= 100 * row.score]
                for window in windows:
                    window[2] += 1
                    found.append((anchor, window[0], window[2], row.id, window[1], row.score))
            yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    keyed = near.unionByName(far).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "id")
    return keyed.mapInPandas(fill_windows, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
