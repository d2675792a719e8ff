"""Language identification that allows for mixed texts.

Every language has a distribution of letter trigrams, counted over all training documents. A document is a
mixture: expectation-maximisation estimates which share of its words each language explains best. Sets of one, two and
more languages compete by likelihood less a penalty per language, so a few foreign words don't add a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.toxicity import CLASSES

BUCKETS = 1 << 16
UNKNOWN = "und"
BLOCK = 1 << 18


def trigrams(data: np.ndarray) -> np.ndarray:
    """Hashed trigram that ends at each letter; 0 elsewhere. The character before a word counts as its first."""
    c = np.pad(CLASSES[data], (2, 0))
    code = (c[:-2] * 53 + c[1:-1]) * 53 + c[2:]
    return np.where(c[2:] > 0, (code * 0x9E3779B1 & 0xFFFFFFFF) % (BUCKETS - 1) + 1, 0)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


@dataclass(frozen=True)
class Languages:
    names: list[str]
    log_shares: np.ndarray  # trigram by language

    def word_fits(self, text: str) -> np.ndarray:
        """Log-likelihood of each word under each language."""
        data, parts = as_bytes(text), []
        starts = np.r_[0, np.flatnonzero((data[1:] > 32) & (data[:-1] <= 32)) + 1]
        for first in range(0, len(starts), BLOCK // 8):  # bounds the working memory of a very long text
            own = starts[first:first + BLOCK // 8]
            end = starts[first + len(own)] if first + len(own) < len(starts) else len(data)
            parts.append(np.add.reduceat(self.log_shares[trigrams(data[own[0]:end])], own - own[0], axis=0))
        fits = np.concatenate(parts)
        return fits[fits.any(axis=1)]

    def mixture(self, text: str | None, penalty: float = 3.0, rounds: int = 12) -> dict[str, float]:
        """Share of each language in the chosen set; empty for texts without a letter."""
        if not self.names or not text or not any(map(str.isalpha, text)):
            return {}
        fits = self.word_fits(text)
        if not len(fits):
            return {}
        top = fits.max(axis=1, keepdims=True)
        odds = np.exp(np.maximum(fits - top, -50))

        def estimate(chosen: np.ndarray) -> tuple[float, np.ndarray]:
            own, shares = odds[:, chosen], np.full(len(chosen), 1 / len(chosen))
            for _ in range(rounds if len(chosen) > 1 else 0):
                joint = own * shares
                shares = (joint / np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)).mean(axis=0)
            return float(np.log(np.maximum(own @ shares, 1e-300)).sum()) - penalty * len(chosen) * np.log(len(own) + 1), shares

        order = np.argsort(-estimate(np.arange(len(self.names)))[1], kind="stable")
        best, shares, chosen = -np.inf, None, None
        for size in range(1, len(order) + 1):
            value, found = estimate(order[:size])
            if value <= best:
                break
            best, shares, chosen = value, found, order[:size]
        return {self.names[i]: float(s) for i, s in zip(chosen, shares)}


def learn(docs: DataFrame, text: str = "text", language: str = "lang") -> Languages:
    """Count trigrams over all given documents with a language. At most 65,536 counts a language reach the driver."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, body in zip(batch["language"], batch["text"]):
                found = sums.setdefault(name, np.zeros(BUCKETS, np.int64))
                found += np.bincount(trigrams(as_bytes(body)), minlength=BUCKETS)
        for name, found in sums.items():
            at = np.flatnonzero(found)
            yield pd.DataFrame({"language": name, "trigram": at, "n": found[at]})

    known = docs.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).dropna()
    rows = known.mapInPandas(counted, "language string, trigram long, n long").groupBy("language", "trigram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["language"].unique())
    counts = np.full((BUCKETS, len(names)), 0.5)
    counts[rows["trigram"].astype(int), rows["language"].map({n: i for i, n in enumerate(names)}).astype(int)] += rows["n"]
    logs = np.log(counts / counts[1:].sum(axis=0, keepdims=True)) if names else counts
    logs[0] = 0
    return Languages(names, logs.astype(np.float32))


def with_language(docs: DataFrame, languages: Languages, text: str = "text") -> DataFrame:
    """Add ``language`` (``lang_pred``, ``score`` and all ``shares``), replacing a column of that name.

    ``score`` is the share of the predicted language. Texts that are null or have no letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)  # 256 KB a language

    @F.pandas_udf("lang_pred string, score double, shares string")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.mixture(t) for t in texts]
        best = [max(m, key=m.get) if m else UNKNOWN for m in found]
        return pd.DataFrame({"lang_pred": best, "score": [m.get(b, 0.0) for m, b in zip(found, best)],
                             "shares": [" ".join(f"{k}:{v:.3f}" for k, v in m.items()) for m in found]})

    return docs.withColumn("language", identify(F.col(text)))
