"""Text quality classifier: a sparse ensemble of conjunctive rules.

Shallow trees are grown on the statistics of labelled texts, every path in them
becomes a rule (a conjunction of thresholds), and a lasso-penalised logistic
regression keeps the few rules that matter. The fitted rules compile into one
Spark column expression, so scoring is a plain projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palettespark.llm.shared import unit_hash

STATISTICS = ("log_length", "upper", "digits", "spaces", "line_breaks", "sentence_marks", "exclamations",
              "symbols", "non_ascii", "word_length", "distinct_words", "repeated_words", "marked_words")

SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"


def statistics_of(text: str | None) -> list[float]:
    """The statistics of one whole text, in the order of STATISTICS; null counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    if not raw:
        return [0.0] * len(STATISTICS)
    n = len(raw)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    of = lambda chars: float(count[list(chars)].sum()) / n
    words = raw.split()
    n_words = max(1, len(words))
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    marked = sum(1 for w in words if w[-1] in b"!#$%&*|")
    return [float(np.log1p(n)), float(count[65:91].sum()) / n, float(count[48:58].sum()) / n, of(b" "), of(b"\n"),
            of(b".,;:?"), of(b"!"), of(SYMBOLS), float(count[128:].sum()) / n, n / n_words,
            len(set(words)) / n_words, repeated / n_words, marked / n_words]


def text_statistics(text) -> Column:
    """The statistics of a text column as a struct."""
    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([statistics_of(t) for t in texts], columns=list(STATISTICS), dtype=float)
    return measure(text)


@dataclass(frozen=True)
class RuleModel:
    """``rules`` holds (weight, ((statistic, is_above, threshold), ...)) for each kept rule."""

    intercept: float
    rules: tuple

    def score(self, statistics: Column) -> Column:
        """The chance, 0 to 1, that a text with these statistics is good."""
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            holds = F.lit(True)
            for name, above, threshold in conditions:
                value = statistics[name]
                holds = holds & (value > threshold if above else value <= threshold)
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1.0 / (1.0 + F.exp(-total))


def _grow(x: np.ndarray, cuts: list[np.ndarray], residual: np.ndarray, rows: np.ndarray, depth: int,
          path: tuple, paths: list, fit: np.ndarray, least: int) -> None:
    """Split ``rows`` where it lowers the squared residual most; note every path, fill in the leaves' means."""
    if path:
        paths.append(path)
    best, r = (1e-9, None, None), residual[rows]
    mean = r.mean()
    for j, edges in enumerate(cuts if depth and len(rows) >= 2 * least else ()):
        if not len(edges):
            continue
        n = np.cumsum(np.bincount(x[rows, j], minlength=len(edges) + 1))[:-1]
        s = np.cumsum(np.bincount(x[rows, j], r - mean, minlength=len(edges) + 1))[:-1]
        gain = np.where((n >= least) & (len(rows) - n >= least), s * s / np.maximum(n, 1) + s * s / np.maximum(len(rows) - n, 1), 0)
        if gain.max() > best[0]:
            best = (gain.max(), j, int(gain.argmax()))
    if best[1] is None:
        fit[rows] = mean
        return
    _, j, k = best
    left = x[rows, j] <= k
    for side, above in ((left, False), (~left, True)):
        _grow(x, cuts, residual, rows[side], depth - 1, (*path, (j, above, float(cuts[j][k]))), paths, fit, least)


def _lasso_logistic(z: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[float, np.ndarray]:
    """Accelerated proximal gradient on the mean logistic loss; the intercept is not penalised."""
    n, d = z.shape
    v = np.ones(d, np.float32)
    for _ in range(15):
        v = z.T @ (z @ v)
        v /= np.linalg.norm(v) or 1
    rate = 1 / (0.25 * (float(np.linalg.norm(z @ v)) ** 2 / n + 1) * 1.05)
    b = at_b = float(np.log(y.mean() / (1 - y.mean())))
    w = at = np.zeros(d, np.float32)
    t = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(z @ at + at_b))) - y
        new = at - rate * (z.T @ error.astype(np.float32)) / n
        new = (np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)).astype(np.float32)
        new_b, next_t = at_b - rate * float(error.mean()), (1 + (1 + 4 * t * t) ** 0.5) / 2
        at, at_b = new + np.float32((t - 1) / next_t) * (new - w), new_b + (t - 1) / next_t * (new_b - b)
        w, b, t = new, new_b, next_t
    return b, w


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 3, penalty: float = 5e-4,
              steps: int = 400, seed: int = 7) -> RuleModel:
    """Fit the ensemble to statistics ``x`` (one row per text) and labels ``y`` (0 or 1).

    Without rows the score is 0.5 for every text; with one label only it is
    that label's smoothed share.
    """
    if len(y) == 0 or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return RuleModel(float(np.log(share / (1 - share))), ())
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 66)[1:-1])) for c in x.T]
    cuts = [c[c < col.max()] for c, col in zip(cuts, x.T)]
    binned = np.stack([np.searchsorted(c, col, side="left") for c, col in zip(cuts, x.T)], 1)
    draw, raw, paths, fit = np.random.default_rng(seed), np.zeros(len(y)), [], np.zeros(len(y))
    for _ in range(trees):
        residual = y - 1 / (1 + np.exp(-raw))
        kept = [c if draw.random() < 0.7 else c[:0] for c in cuts]
        _grow(binned, kept, residual, np.arange(len(y)), depth, (), paths, fit, max(5, len(y) // 500))
        raw = raw + 2 * fit
    paths = sorted(set(paths))
    z = np.ones((len(y), len(paths)), np.float32)
    for k, path in enumerate(paths):
        for j, above, threshold in path:
            z[:, k] *= (x[:, j] > threshold) == above
    b, w = _lasso_logistic(z, y, penalty, steps)
    return RuleModel(b, tuple((float(w[k]), tuple((STATISTICS[j], above, t) for j, above, t in path))
                              for k, path in enumerate(paths) if w[k] != 0))


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> RuleModel:
    """Fit rules to the texts that ``labels`` marks 0 or 1.

    About ``max_rows`` labelled rows are used, drawn by a hash of their id; that
    bound keeps both the broadcast ids and the fit small at any corpus size.
    Null labels are left out; repeated rows weigh as often as they occur.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("y"))
    share = max_rows / max(1, marked.count())
    if share < 1:
        marked = marked.where(unit_hash("doc_id", F.lit("training rows")) < share)
    found = (documents.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
             .select(text_statistics("text").alias("s"), "y").select("s.*", "y").toPandas())
    found = found.sort_values(list(found.columns)).to_numpy(float)
    return fit_rules(found[:, :-1], found[:, -1])


def score(documents: DataFrame, model: RuleModel, column: str = "score") -> DataFrame:
    """Add the quality score of every whole text to ``documents``.

    Null and empty texts get the score of an all-zero row of statistics. Other
    columns pass through; one already called ``column`` is replaced.
    """
    marked = documents.withColumn("__statistics", text_statistics("text"))
    return marked.withColumn(column, model.score(F.col("__statistics"))).drop("__statistics")
