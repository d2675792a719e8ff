"""Packing of tokenized documents into training sequences by minimum bin slack.

A sequence starts with the longest piece left. A subset-sum table over the lengths still available, kept as the
bits of one integer, finds the fullest feasible combination for the rest, which is then removed. The plan only
depends on how many pieces have each length, so it is made from one count per length, whatever the corpus size,
and a combination is used as often as the counts allow. Pieces then find their place by length and number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import keep
from starmart.llm.tokens import encoder

NUMBERED_TOGETHER = 500
PIECES = "id string, piece int, start long, length long, ids_crc32 long"


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum that fits in ``room``; longer lengths first."""
    reach, steps, limit = 1, [], (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            taken = min(copies, left)
            steps.append((length, taken, reach))
            reach |= reach << length * taken & limit
            left, copies = left - taken, copies * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= length * taken
    return chosen


@dataclass(frozen=True)
class Plan:
    """Ranges of numbered pieces of one length, sorted by length and first number, with the place of each."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray  # pieces of this length per sequence
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (self.length << 44) + self.first
        at = np.searchsorted(key, (length << 44) + number, side="right") - 1
        turn = number - self.first[at]
        return self.sequence[at] + turn // self.each[at], self.offset[at] + turn % self.each[at] * length


def plan(counts: dict[int, int], capacity: int) -> Plan:
    """Fill sequences of ``capacity`` with pieces, given the number of pieces of each length."""
    left, used, rows, sequence = {n: c for n, c in counts.items() if c}, dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        chosen = fullest({n: c for n, c in others.items() if c}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[n] // k for n, k in chosen.items()), 0
        for n, k in chosen.items():
            rows.append((n, used[n], k, sequence, offset))
            offset += n * k
            used[n] += k * times
            left[n] -= k * times
            if not left[n]:
                del left[n]
        sequence += times
    return Plan(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def cut(docs: DataFrame, id_col: str, text: str, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those over ``capacity`` into pieces."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer, white_space=False).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for name, body in zip(batch["id"], batch["text"]):
                ids = encode(body) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((name, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("string").alias("id"), F.col(text).cast("string").alias("text")).mapInPandas(pieces, PIECES)


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text", capacity: int = 4096,
         end_id: int = 1) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``id_col``, ``piece``, ``start`` (the document's ids before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Null and empty texts are one end id. Repeated rows are packed as often as they
    occur. Other columns are not returned.
    """
    pieces = keep(cut(docs, id_col, text, tokenizer, capacity, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    made = plan(counts, capacity)

    # Number the pieces of each length without gathering a common length in one task.
    buckets = max(1, sum(counts.values()) // NUMBERED_TOGETHER)
    order = F.xxhash64("id", "piece", "ids_crc32")
    pieces = keep(pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "piece", F.rand(5)), F.lit(buckets))), "pieces")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")
    bases = keep(pieces.groupBy("length", "bucket").count().select("length", "bucket", before.alias("base")), "piece-numbers")
    number = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(order)) - 1
    numbered = pieces.withColumn("number", number).join(bases, ["length", "bucket"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = made.place(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = numbered.withColumn("place", place("length", F.col("base") + F.col("number")))
    key = F.col("id").cast(docs.schema[id_col].dataType).alias(id_col)
    return placed.select(key, "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
