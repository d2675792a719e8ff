"""Importance resampling of documents towards a target collection.

Texts are bags of hashed word runs. A run's bucket gains weight when the target holds it more often than the
corpus does. All gains fit in one array, so a document's weight is a sum of array entries. Gumbel noise from
the document's id turns the weights into scores, and the highest scores are a weighted sample without replacement.

The cutoff is found without sorting the corpus: a quantile sketch proposes a bracket of scores around it, exact counts
outside the bracket confirm or widen it, and only the documents in the bracket are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import keep

BUCKETS = 10_000
SKETCH_ACCURACY = 10_000
# Words over this many bytes are rare enough to be hashed one by one. Forgetting known words bounds a worker's memory.
LONG_WORD = 64
KNOWN_WORDS = 500_000
# A-Z become small; other ASCII characters that are neither letters nor digits separate words.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


class RunHasher:
    """CRC-32 of all runs of one to three words, put together from the words' own checksums.

    Appending n bytes to a text changes its checksum by a linear map that only depends on n, so the map is tabled per byte.
    """

    def __init__(self) -> None:
        after = [[[zlib.crc32(bytes(n), b << 8 * k) ^ zlib.crc32(bytes(n)) for b in range(256)] for k in range(4)] for n in range(LONG_WORD + 2)]
        self.after = np.array(after, np.uint32)
        self.words: dict[bytes, int] = {}

    def joined(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Checksum of ``left + right`` when ``right`` has ``length`` bytes."""
        return right ^ self.after[length, 0, left & 255] ^ self.after[length, 1, left >> 8 & 255] \
            ^ self.after[length, 2, left >> 16 & 255] ^ self.after[length, 3, left >> 24]

    def hashes(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of words, and the checksum of every run."""
        words = (text or "").encode("utf-8", "replace").translate(FOLD).split()
        if new := set(words).difference(self.words):
            if len(self.words) + len(new) > KNOWN_WORDS:
                self.words, new = {}, set(words)
            self.words.update({w: min(len(w), LONG_WORD + 1) << 32 | zlib.crc32(w) for w in new})
        packed = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        one, length = (packed & 0xFFFFFFFF).astype(np.uint32), packed >> 32
        spaced = self.joined(np.full(len(one), zlib.crc32(b" "), np.uint32), one, np.minimum(length, LONG_WORD))
        runs, follows = [one], np.minimum(length, LONG_WORD) + 1
        for width in (2, 3):
            runs.append(self.joined(runs[-1][:-1], spaced[width - 1:], follows[width - 1:]))
            for long in np.flatnonzero(length > LONG_WORD):
                for start in range(max(0, long - width + 1), min(long, len(words) - width) + 1):
                    runs[-1][start] = zlib.crc32(b" ".join(words[start:start + width]))
        return len(words), np.concatenate(runs)


def run_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How often the runs of all texts fall in each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, total = RunHasher(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for body in batch["text"]:
                total += np.bincount(hasher.hashes(body)[1] % BUCKETS, minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    counted = texts.select(F.col(text).cast("string").alias("text")).mapInPandas(count, "bucket int, n long")
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most BUCKETS rows
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed bucket shares in thousandths, rounded down."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_score(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text: str = "text", seed: int = 42) -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document; the score is null without id."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # BUCKETS longs

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = RunHasher()
        for texts in batches:
            rows = []
            for body in texts:
                words, hashes = hasher.hashes(body)
                rows.append((words, len(hashes), int(shared.value[hashes % BUCKETS].sum())))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"]).astype("int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = docs.select(F.col(id_col).alias("id"), weigh(F.col(text).cast("string")).alias("w")).select("id", "w.*")
    return weighed.withColumn("score", F.col("weight") + noise)


def bracket(scores: DataFrame, rank: int, total: int) -> tuple[int, int, int]:
    """Lowest and highest score of a range that holds the score at ``rank`` from the top, and the number of scores above it."""
    margin = 2 / SKETCH_ACCURACY
    while True:
        shares = [min(1.0, max(0.0, 1 - rank / total + side * margin)) for side in (-1, 1)]
        low, high = scores.agg(F.percentile_approx("score", F.array(*map(F.lit, shares)), F.lit(SKETCH_ACCURACY))).first()[0]
        above, reached = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < rank <= reached:
            return low, high, above
        margin *= 8


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank``, from 1 in ``order``. Rows are sorted in ranges and counted per range, never gathered."""
    ranges = keep(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranked-ranges")
    before = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    starts = ranges.groupBy("range").count().select("range", before.alias("before"))  # one row per range
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.withColumn("within", within).join(F.broadcast(starts), "range").withColumn("rank", F.col("before") + F.col("within")) \
        .drop("range", "before", "within")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, id_col: str = "doc_id",
             text: str = "text", target_text: str = "text", seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words so that they resemble ``target``.

    Returns ``id_col``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for every document; the rank is null
    for those not drawn. Ties go to the smaller id. Null and empty texts have no features and weight 0. Documents without id
    have no score and are never drawn. Repeated rows are scored and drawn like any other. Other columns are not returned.
    """
    gains = bucket_gains(run_counts(docs, text), run_counts(target, target_text))
    scored = keep(with_score(docs, gains, id_col, text, seed), "resample-scores")
    able = scored.filter((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    total = able.count()
    wanted = percent * total // 100
    order = [F.col("score").desc(), F.col("id").asc()]
    drawn = F.lit(False)
    if wanted:
        low, high, above = bracket(able, wanted, total)
        last = ranked(able.filter(F.col("score").between(low, high)), order).filter(F.col("rank") == wanted - above).first()
        tied = (F.col("score") == last["score"]) & (F.col("id") <= F.lit(last["id"]))
        drawn = (F.col("n_words") >= least_words) & F.coalesce((F.col("score") > last["score"]) | tied, F.lit(False))
    top = ranked(scored.filter(drawn), order)
    top = top.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))  # repeated rows may tie with the last one
    rest = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return top.unionByName(rest).withColumnRenamed("id", id_col)
