"""Toxicity scores from averaged subword embeddings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text import without

# Whitespace bytes become word boundaries; n-grams may start or end at one but not cross it.
BOUNDARY = 32
FOLD = np.arange(256, dtype=np.uint8)
FOLD[9:14] = BOUNDARY


def subwords(text: str | None, buckets: int) -> np.ndarray:
    """Bucket of every byte n-gram (3 to 5) of the words of a text, lower-cased, repeats kept."""
    folded = FOLD[np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace"), np.uint8)]
    blank = folded == BOUNDARY
    code = folded.astype(np.uint64)
    found = []
    gram, crosses = code[:-1] | (code[1:] << 8), np.zeros(max(len(code) - 1, 0), bool)
    for n in (3, 4, 5):
        gram = gram[:-1] | (code[n - 1 :] << np.uint64(8 * (n - 1)))
        crosses = crosses[:-1] | blank[n - 2 : -1]
        mixed = gram * np.uint64(0x9E3779B97F4A7C15)
        found.append((mixed ^ (mixed >> np.uint64(29)))[~crosses] * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40))
    return (np.concatenate(found) % np.uint64(buckets)).astype(np.int32)


class SubwordClassifier:
    """Embeddings of subword buckets, averaged over a text, under a linear softmax of two classes."""

    def __init__(self, buckets: int = 1 << 17, dimensions: int = 8, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.buckets = buckets
        self.embeddings = np.zeros((buckets, dimensions), np.float32)
        self.weights = draw.uniform(-1, 1, (dimensions, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(
        self, texts: list[str], labels: list[int], min_texts: int = 2, epochs: int = 6, steps: int = 150,
        rate: float = 1.5, batch: int = 64, seed: int = 0,
    ) -> SubwordClassifier:
        """Learns embeddings and softmax together, by Adagrad steps on the log loss.

        Vectors start at zero and move by smaller steps the better chance alone
        explains in which texts a subword is.  So a rare word of one class is
        learned from a few texts, while the many subwords without a leaning
        cannot add up to a memory of the texts.  Those of fewer than
        ``min_texts`` texts stay at zero.  Few texts are passed over more than
        ``epochs`` times, until there were ``steps`` steps.
        """
        labels = np.asarray(labels, int)
        # Without evidence a text belongs to class 0.
        self.bias[:] = np.log(np.bincount(labels, minlength=2) + (2, 1))
        held_by = np.zeros((2, self.buckets), int)
        for text, label in zip(texts, labels, strict=True):
            held_by[label, np.unique(subwords(text, self.buckets))] += 1
        known = np.flatnonzero(held_by.sum(0) >= min_texts)
        pace = rate * leaning(held_by[:, known], np.bincount(labels, minlength=2))[:, None]
        place = np.full(self.buckets, -1, np.int32)
        place[known] = np.arange(len(known))
        bags = []
        for text in texts:
            found, counts = np.unique(place[subwords(text, self.buckets)], return_counts=True)
            share = (counts / max(1, counts.sum())).astype(np.float32)
            bags.append((found[found >= 0], share[found >= 0]))
        vectors = self.embeddings[known]
        seen, seen_top = np.full_like(vectors, 1e-8), np.full_like(self.weights, 1e-8)
        draw = np.random.default_rng(seed)
        usable = np.array([i for i, (b, _) in enumerate(bags) if len(b)], int)
        for _ in range(max(epochs, -(-steps * batch // len(usable))) if len(usable) else 0):
            for chosen in np.array_split(draw.permutation(usable), max(1, len(usable) // batch)):
                found, share = (np.concatenate([bags[i][k] for i in chosen]) for k in (0, 1))
                lengths = np.array([len(bags[i][0]) for i in chosen])
                starts = np.cumsum(lengths) - lengths
                average = np.add.reduceat(vectors[found] * share[:, None], starts)
                error = softmax(average @ self.weights + self.bias)
                error[np.arange(len(chosen)), labels[chosen]] -= 1
                error /= len(chosen)
                back = np.repeat(error @ self.weights.T, lengths, axis=0) * share[:, None]
                step = np.stack([np.bincount(found, column, len(known)) for column in back.T], 1)
                top = average.T @ error
                seen += step**2
                seen_top += top**2
                vectors -= pace * step / np.sqrt(seen)
                self.weights -= rate * top / np.sqrt(seen_top)
                self.bias -= rate * error.sum(0)
        self.embeddings[:] = 0
        self.embeddings[known] = vectors
        return self

    def log_odds(self) -> tuple[np.ndarray, float]:
        """What each subword says for class 1, and the bias: a text's log odds are the mean over its subwords plus the bias."""
        towards = self.weights[:, 1] - self.weights[:, 0]
        return (self.embeddings @ towards).astype(np.float32), float(self.bias[1] - self.bias[0])


def leaning(held_by: np.ndarray, texts: np.ndarray, doubt: float = 15.0) -> np.ndarray:
    """How far (0 to 1) chance fails to explain the texts of each class (rows) that hold each subword.

    By the likelihood ratio against the shares of the classes in ``texts``;
    a ratio statistic of ``doubt`` gives a quarter.
    """
    expected = held_by.sum(0) * ((texts + 1) / (texts.sum() + 2))[:, None]
    ratio = 2 * (held_by * np.log(np.maximum(held_by, 1) / expected)).sum(0).clip(0)
    return (ratio / (ratio + doubt)) ** 2


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def train(labelled: DataFrame, max_texts: int = 10_000, buckets: int = 1 << 17) -> tuple[np.ndarray, float]:
    """Trains on ``labelled`` (``text``, ``label`` 0 or 1) and returns the log odds of the subwords and the bias.

    At most ``max_texts`` texts are used, drawn by hash, so one task can hold
    them; more texts no longer improve the model much.  Rows with another or no
    label are left out.  Without any labels every text scores as clean.
    """
    drawn = labelled.where(F.col("label").isin(0, 1)).select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")
    ).orderBy(F.xxhash64("text"), "label").limit(max_texts)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        model = SubwordClassifier(buckets).fit(rows["text"].tolist(), rows["label"].tolist())
        scores, bias = model.log_odds()
        return pd.DataFrame({"scores": [scores.tobytes()], "bias": [bias]})

    trained = drawn.groupBy().applyInPandas(fit, "scores binary, bias double").first()
    if trained is None:
        return np.zeros(buckets, np.float32), float(np.log(1 / 2))
    return np.frombuffer(bytes(trained["scores"]), np.float32), trained["bias"]


def score(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """Adds ``score``, the probability (0 to 1) that a text is toxic; whole texts are read.

    An empty or NULL text gets the score of the bias alone.  A column of that name is replaced.
    """
    scores, bias = model

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        found = (subwords(t, len(scores)) for t in texts)
        odds = np.array([scores[b].mean(dtype=float) if len(b) else 0.0 for b in found])
        return pd.Series(1 / (1 + np.exp(-(odds + bias))))

    scored = probability(F.col(text))
    return without(docs, "score").withColumn("score", scored)
