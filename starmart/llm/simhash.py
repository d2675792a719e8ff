"""SimHash near-duplicate detection.

A text's fingerprint has 64 bits, each set when it is set in over half of the hashes of the text's
word shingles. Texts whose fingerprints differ in a few bits are near copies.

Search uses a segment-popcount embedding. A fingerprint maps to the number of set bits in each of
its 32 two-bit segments. The Manhattan distance of two such count vectors never exceeds the number
of differing bits, so it rules pairs out before the exact check. Counts are written in unary (0 is
00, 1 is 01, 2 is 11), which makes that distance a popcount of an exclusive or. The grid: segments form
``max_bits + 3`` groups, and two vectors within ``max_bits`` agree in at least three of them. So each
fingerprint goes to one cell per choice of three groups, and linked ones share a cell.

Only a spanning forest of each cell's links leaves the cell, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.graph import connected_components, split_hot_cells
from starmart.llm.tables import keep

SEED = 42
SEGMENTS = 32
EQUAL_GROUPS = 3
BLOCK_ROWS = 8192
# Cells up to this size are compared by shifting whole batches; larger ones one by one.
SMALL_CELL = 24


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit fingerprint of a text; 0 when it has no word (or is null).

    Only A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a shingle
    takes is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    spans = zip([0, *ends[:n - 1]], ends[width - 1:])
    counts = np.zeros(64, np.int64)
    hashes = np.fromiter((digest(joined[s:e - 1], SEED) for s, e in spans), np.uint64, n)
    for at in range(0, n, 65536):  # bounds the unpacked bits of a very long text
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 4, name: str = "simhash") -> DataFrame:
    """Add the fingerprint of ``text`` as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprints(F.col(text)))


def unary_counts(print_: Column) -> Column:
    """Set bits per two-bit segment, each count in unary."""
    low = F.lit(0x5555555555555555)
    any_set = print_.bitwiseOR(F.shiftrightunsigned(print_, 1)).bitwiseAND(low)
    both_set = F.shiftleft(print_.bitwiseAND(F.shiftrightunsigned(print_, 1)).bitwiseAND(low), 1)
    return any_set.bitwiseOR(both_set)


def cell_masks(max_bits: int) -> list[int]:
    """For each choice of three segment groups, the bits of the embedding that it covers (signed)."""
    groups = max_bits + EQUAL_GROUPS
    if groups > SEGMENTS:
        raise ValueError(f"max_bits must be at most {SEGMENTS - EQUAL_GROUPS}")
    bits = [sum(3 << 2 * s for s in range(SEGMENTS) if s % groups == g) for g in range(groups)]
    masks = [sum(chosen) for chosen in combinations(bits, EQUAL_GROUPS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links_in_cells(unit: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints, connecting all that are linked within a unit. ``unit`` is sorted."""
    low = np.uint64(0x5555555555555555)
    pairs_set = prints >> np.uint64(1)
    counts = ((prints | pairs_set) & low) | ((prints & pairs_set & low) << np.uint64(1))
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]]) if len(unit) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(unit)])
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    for shift in range(1, SMALL_CELL):
        at = np.flatnonzero((unit[shift:] == unit[:-shift]) & small[shift:])
        if not len(at):
            break
        at = at[np.bitwise_count(counts[at] ^ counts[at + shift]) <= max_bits]
        at = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= max_bits]
        left.append(at)
        right.append(at + shift)
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        rest = np.arange(start, start + size)
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                near = np.bitwise_count(counts[rest] ^ counts[one]) <= max_bits
                near[near] = np.bitwise_count(prints[rest[near]] ^ prints[one]) <= max_bits
                if near.any():
                    found, rest = rest[near], rest[~near]
                    left.append(np.full(len(found), one))
                    right.append(found)
                    reached.extend(found)
    return np.concatenate(left), np.concatenate(right)


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """The links that connect something new, in order."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (rx := root(x)) != (ry := root(y)):
            parent[rx] = ry
            kept.append((x, y))
    return [x for x, _ in kept], [y for _, y in kept]


def fingerprint_links(prints: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` between ids of distinct fingerprints, enough to connect all within ``max_bits``.

    ``prints`` has ``simhash``, without repeats, and a long ``id``.
    """
    embedded = unary_counts(F.col("simhash"))
    cells = F.array(*[F.xxhash64(F.lit(i), embedded.bitwiseAND(F.lit(m))) for i, m in enumerate(cell_masks(max_bits))])
    placed = prints.select("simhash", "id", F.explode(cells).alias("cell"))
    units = split_hot_cells(placed, "cell", block_rows).select("unit", "simhash", "id")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            batch = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
            last = batch["unit"].to_numpy() == batch["unit"].iloc[-1]
            carried, ready = batch[last], batch[~last]
            yield linked(ready)
        if carried is not None:
            yield linked(carried)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = links_in_cells(rows["unit"].to_numpy(), rows["simhash"].to_numpy().view(np.uint64), max_bits)
        ids = rows["id"].to_numpy()
        a, b = spanning_forest(ids[i], ids[j])
        return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    return units.repartition("unit").sortWithinPartitions("unit").mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns ``id_col``, ``simhash`` (signed long) and ``component_id``, the smallest id reachable over
    fingerprints that differ in at most ``max_bits`` bits. Null and empty texts have fingerprint 0 and
    link like any other. Repeated rows stay repeated. A row without id gets the component of its
    fingerprint, which is null when no row with an id has the same one. Other columns are not returned.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    rows = keep(with_fingerprint(rows, "text", shingle_words).select("id", "simhash"), "simhash")
    prints = keep(rows.groupBy("simhash").agg(F.min("id").alias("id")), "simhash-distinct")
    linked = keep(connected_components(fingerprint_links(prints.filter("id IS NOT NULL"), max_bits)), "simhash-components")
    named = keep(prints.join(linked, prints["id"] == linked["node"], "left")
                 .select("simhash", F.coalesce("component", "id").alias("component_id")), "simhash-named")
    return rows.join(named, "simhash").select(F.col("id").alias(id_col), "simhash", "component_id")
