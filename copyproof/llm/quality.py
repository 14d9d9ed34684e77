"""Score the quality of texts with boosted trees over simple statistics of the text.

The trees are grown on histograms: each statistic is cut into bins once, and every
split is chosen from sums per bin.  A finished model is a few arrays (one complete
binary tree per row), which scores a batch of texts by stepping all of them down
one level at a time.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters counted one by one; the others are counted as classes.
MARKS = b"#$%&*!|.,;:?-_=+/<>@\"'()[]{}"
STATISTICS = 17 + len(MARKS)


def text_statistics(text: bytes | None) -> np.ndarray:
    """Numbers that describe a text's characters, words and lines; zeros for a missing or empty text."""
    out = np.zeros(STATISTICS)
    words = text.split() if text else []
    if not words:
        return out
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, size = len(words), len(text)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    seen = Counter(words)
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    lines = [x for x in text.split(b"\n") if x.strip()]
    common = Counter(lines).most_common(1)[0][1]
    lengths = [len(x) for x in lines]
    pairs = len(set(zip(words, words[1:]))) / max(1, n - 1)
    out[:17] = (
        np.log1p(n), (size - counts[32] - counts[10]) / n, upper / (upper + lower + 1), counts[48:58].sum() / size,
        counts[128:].sum() / size, len(seen) / n, len(seen) / np.sqrt(n), seen.most_common(1)[0][1] / n,
        repeats / n, pairs, len(lines), n / len(lines), max(lengths) / size, common / len(lines),
        np.mean([x[:1].isupper() for x in lines]), np.mean([x[-1:] in b".!?" for x in lines]),
        len(max(words, key=len)))
    out[17:] = counts[list(MARKS)] / n
    return out


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays: per tree and node a statistic, its threshold, and the leaves' values."""

    start: float
    statistic: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, line = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.statistic.shape[1]
        for statistic, threshold, value in zip(self.statistic, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[line, statistic[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def grow_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
               bins: int = 64, leaf_weight: float = 2.0, ridge: float = 1.0) -> Trees:
    """Fit boosted trees for a 0/1 label; without both labels every score is the smoothed share of 1."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner = 2**depth - 1
    start = float(np.log(share / (1 - share)))
    if len(labels) == 0 or labels.min() == labels.max():
        return Trees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)], 1)
    width = bins * np.arange(rows.shape[1])
    total = np.full(len(rows), start)
    statistic = np.zeros((trees, inner), np.int64)
    threshold, value = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cells = ((node - first)[:, None] * rows.shape[1] * bins + width + binned).ravel()
            shape = (nodes, rows.shape[1], bins)
            g, h = (np.bincount(cells, np.repeat(x, rows.shape[1]), nodes * rows.shape[1] * bins)
                    .reshape(shape).cumsum(2) for x in (slope, weight))
            g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + ridge) + (g_all - g)**2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(h < leaf_weight) | (h_all - h < leaf_weight)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            for k, cell in enumerate(best):
                column, b = divmod(int(cell), bins)
                if gain[k, column, b] > 1e-9 and b < len(cuts[column]):
                    statistic[t, first + k], threshold[t, first + k] = column, cuts[column][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), statistic[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        total += value[t, leaf]
    return Trees(start, statistic, threshold, value)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality") -> Trees:
    """Learn from labelled documents, at most ``max_rows`` of them (chosen by a hash of the id).

    Only the text is looked at.  Labels that are missing are ignored; an id with several
    labels counts as 1 if any is 1.
    """
    chosen = (labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label"))
              .where("_id is not null and _label is not null").groupBy("_id").agg(F.max("_label").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    statistics = F.pandas_udf(_statistics_of, "array<double>")
    rows = (docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").cast("binary").alias("_t"))
            .join(F.broadcast(chosen), "_id").select("_id", "_label", statistics("_t").alias("x")).toArrow()
            .sort_by([("_id", "ascending")]))
    known = np.array(rows.column("x").to_pylist(), float).reshape(-1, STATISTICS)
    return grow_trees(known, rows.column("_label").to_numpy().astype(float))


def _statistics_of(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(t) for t in texts])


def quality_score(model: Trees, text_column: str = "text"):
    """Column with the model's score (0 to 1) of each whole text; missing and empty texts score alike."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([text_statistics(t) for t in texts]))) if len(texts) else \
            pd.Series([], dtype=float)

    return F.pandas_udf(score, "double")(F.col(text_column).cast("string").cast("binary"))
