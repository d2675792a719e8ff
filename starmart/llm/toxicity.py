"""Toxicity of texts by a support vector machine over a gapped string kernel.

The kernel compares short stretches of text by the four-letter subsequences that their words share, where a
character may lie between the letters, which lowers the weight. The start of a word counts as a letter. So a word with a character
inserted stays close to the plain one (least so in the middle of a short word), and so do the forms of one stem. Digits and punctuation inside words and spaces between single letters
are skipped at no cost. Landmark stretches span a Nyström approximation of the kernel. Because the kernel is a sum over
subsequences, the trained machine folds into one weight per subsequence.

The machine learns from the sentences of labelled documents. A label does not say which sentences earned it, so training starts
from how much more often each subsequence occurs in sentences of toxic documents than in others. The stretches that look worst are
the examples, and each round looks for them again with the machine trained so far. A text's score rests on its few worst stretches
and its length, because a long clean text holds some chance hits. That last step is fitted on documents the machine has not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import keep

GAPS = ((1, 2, 3), (2, 3, 4), (1, 3, 4), (1, 2, 4))
DECAY = 0.7
STRETCH = 12
KINDS = 48
SIZE = 1 << 17  # subsequences are hashed to this many weights
LANDMARKS = 256
ROUNDS = 3
# A text is judged by this many of its worst stretches.
WORST = 3
# So many sentences count as seen before with the average share of toxic ones, so rare subsequences prove little.
PRIOR_SENTENCES = 20

# Letters have 47 classes, bytes beyond ASCII 21 of them; 0 is everything else and matches nothing.
CLASSES = np.zeros(256, np.int64)
CLASSES[np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)] = np.arange(1, 27)
CLASSES[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = np.arange(1, 27)
CLASSES[128:] = 27 + np.arange(128) % 21
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def letters(text: str | None) -> bytes:
    """The text without digits and punctuation, and without the spaces of spelled-out words."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    data = data[(CLASSES[data] > 0) | BLANK[data]]
    blank = np.pad(BLANK[data], 2, constant_values=True)
    single = ~blank[1:-1] & blank[:-2] & blank[2:]  # from one before the first to one after the last
    return data[~(BLANK[data] & single[:-2] & single[2:])].tobytes()


def subsequences(data: bytes) -> list[tuple[np.ndarray, float]]:
    """For each gap pattern, the subsequence that starts at each character, and the pattern's weight."""
    data = np.frombuffer(data, np.uint8)
    n, blank = len(data), BLANK[data]
    c, word = np.pad(CLASSES[data], (0, 4)), np.pad(np.cumsum(blank), (0, 4), constant_values=-1)
    first = np.where(blank, KINDS, c[:n])  # a blank stands for the start of the word after it
    found = []
    for gaps in GAPS:
        code, whole = first, (first > 0) & (word[:n] == word[gaps[-1]:gaps[-1] + n])
        for g in gaps:
            code, whole = code * (KINDS + 1) + c[g:g + n], whole & (c[g:g + n] > 0)
        hashed = (code * 0x9E3779B1 & 0xFFFFFFFF) % (SIZE - 1) + 1
        found.append((np.where(whole, hashed, 0), DECAY ** (gaps[-1] - 3)))
    return found


def features(stretch: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The kernel's feature vector of a stretch: subsequences and their weights."""
    found = subsequences(stretch)
    index, at = np.unique(np.concatenate([i for i, _ in found]), return_inverse=True)
    value = np.bincount(at, np.repeat([w for _, w in found], len(stretch)), len(index)) * (index > 0)
    return index, value


def stretch_sums(data: bytes, weights: np.ndarray) -> np.ndarray:
    """Weight of the stretch that ends at each character."""
    at = np.zeros(len(data) + STRETCH, np.float32)
    for index, weight in subsequences(data):
        at[STRETCH:] += weights[index] * np.float32(weight)
    total = np.cumsum(at, dtype=np.float64)
    return total[STRETCH:] - total[:-STRETCH]


def worst_stretches(data: bytes, weights: np.ndarray, chunk: int = 1 << 20) -> list[tuple[float, bytes]]:
    """The ``WORST`` stretches of highest positive weight that do not overlap, with their weights."""
    found = []
    for start in range(0, len(data), chunk):
        first = max(0, start - STRETCH - 4)  # chunks overlap by one stretch
        sums = stretch_sums(data[first:start + chunk + 4], weights)
        for _ in range(WORST):
            end = int(sums.argmax())
            if sums[end] <= 0:
                break
            found.append((float(sums[end]), first + end))
            sums[max(0, end - STRETCH - 3):end + STRETCH + 4] = 0
    apart: list[tuple[float, int]] = []
    for weight, end in sorted(found, reverse=True):
        if len(apart) < WORST and all(abs(end - other) > STRETCH for _, other in apart):
            apart.append((weight, end))
    return [(weight, data[max(0, end - STRETCH + 1):end + 5]) for weight, end in apart]


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    factors: np.ndarray  # of the worst stretches' weight, of the length's logarithm, and the constant
    longest: int  # letters of the longest text learnt from; longer ones are judged like it

    def inputs(self, data: bytes) -> list[float]:
        length = np.count_nonzero(CLASSES[np.frombuffer(data, np.uint8)])
        return [sum(w for w, _ in worst_stretches(data, self.weights)), float(np.log(100 + min(length, self.longest))), 1.0]

    def score(self, text: str | None) -> float:
        """Toxicity from 0 to 1; texts without letters get the score of an empty one."""
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.factors, self.inputs(letters(text))), -50, 50))))


def support_vectors(x: np.ndarray, y: np.ndarray, steps: int = 800, penalty: float = 1e-3) -> np.ndarray:
    """Linear machine under squared hinge loss without intercept against a margin of 0 for empty text."""
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    rate = 1 / (2 * np.linalg.norm(x.T * share @ x, 2) + penalty)
    for _ in range(steps):
        slack = np.maximum(0, np.where(y > 0, 1, 0) - np.where(y > 0, 1, -1) * (x @ w))
        speed = 0.9 * speed - rate * (penalty * w - 2 * x.T @ (share * slack * np.where(y > 0, 1, -1)))
        w = w + speed
    return w


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, steps: int = 50) -> np.ndarray:
    """Factors of a logistic regression, by Newton's method."""
    factors = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        curve = (x.T * (p * (1 - p) + 1e-6)) @ x + penalty * np.eye(len(factors))
        factors -= np.linalg.solve(curve, x.T @ (p - y) + penalty * factors)
    return factors


def first_weights(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Log ratio of each subsequence's share in sentences of toxic documents to the average one. Repeated sentences of a text count once."""
    seen, total = np.zeros((2, SIZE)), np.zeros(2)
    for text, label in zip(texts, toxic):
        sentences = dict.fromkeys(re.split(r"(?<=[.!?\n])\s", text))
        total[label] += len(sentences)
        for index, _ in subsequences(letters("\n".join(sentences))):
            seen[label] += np.bincount(index, minlength=SIZE)
    share = total[1] / total.sum()
    weights = np.log((seen[1] + PRIOR_SENTENCES * share) / (seen.sum(axis=0) * share + PRIOR_SENTENCES * share))
    weights[0] = 0
    return weights.astype(np.float32)


def fit(texts: list[str | None], toxic: list[int]) -> Model:
    """Train on labelled documents. Without any toxic or any clean one, every text scores near 0."""
    texts, toxic, rng = [t or "" for t in texts], np.array(toxic, np.int64), np.random.default_rng(0)
    unseen = rng.random(len(texts)) < 0.3
    if len({*toxic[unseen]}) < 2 or len({*toxic[~unseen]}) < 2:
        unseen[:] = False
    learnt = np.flatnonzero(~unseen)
    if len({*toxic[learnt]}) < 2:
        return Model(np.zeros(SIZE, np.float32), np.array([0.0, 0.0, -10.0]), 0)
    data = [letters(t) for t in texts]

    def examples(label: int) -> list[bytes]:
        return [s for i in learnt if toxic[i] == label for _, s in worst_stretches(data[i], weights)]

    weights = first_weights([texts[i] for i in learnt], toxic[learnt])
    positive, negative = examples(1), examples(0)
    marks = [group[i] for group, n in ((positive, LANDMARKS * 3 // 4), (negative, LANDMARKS // 4)) for i in rng.permutation(len(group))[:n]]
    basis = np.zeros((len(marks), SIZE), np.float32)
    for row, mark in zip(basis, marks):
        index, value = features(mark)
        row[index] = value / max(float(np.linalg.norm(value)), 1e-9)
    values, vectors = np.linalg.eigh(basis @ basis.T)
    strong = values > 1e-4 * values.max()
    projection = basis.T @ (vectors[:, strong] / np.sqrt(values[strong])).astype(np.float32)  # subsequences to Nyström features
    for _ in range(ROUNDS):
        x = np.array([value @ projection[index] for index, value in map(features, positive + negative)])
        y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
        weights = projection @ support_vectors(x, y).astype(np.float32)
        positive, negative = examples(1), negative + examples(0)  # clean stretches that stay bad count again
    model = Model(weights, np.zeros(3), max(map(len, data)))
    judged = np.flatnonzero(unseen) if unseen.any() else learnt
    factors = logistic(np.array([model.inputs(data[i]) for i in judged]), toxic[judged])
    return Model(weights, factors, model.longest)


def train(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 1500, max_chars: int = 20_000) -> Model:
    """Fit on a bounded sample of labelled documents: ``per_class`` of each label, none over ``max_chars`` characters.

    ``usable`` says which rows of ``docs`` may be learnt from. The sample is the rows with the smallest hashed ids.
    """
    known = docs.filter(usable & (F.length("text") <= max_chars)).select("doc_id")
    known = known.join(labels.select("doc_id", "toxic").filter("toxic IN (0, 1)"), "doc_id")
    chosen = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)]
    # Ids are chosen before texts are touched, so only the sample's texts ever move.
    ids = keep(chosen[0].union(chosen[1]), "toxicity-sample")
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy("doc_id").collect()
    return fit([r["text"] for r in rows], [int(r["toxic"]) for r in rows])


def with_score(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the toxicity of every whole text, replacing a column of that name. Null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight per hashed subsequence: 512 KB

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, scores(F.col(text)))
