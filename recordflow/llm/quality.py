"""Text quality by a sparse ensemble of rules over text statistics.

Small trees grown on samples of labelled texts supply conjunctive rules ("many
capitals and few distinct words"); a lasso logistic regression keeps the useful
ones and weighs them. The model is a Spark expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from recordflow.llm.rolling import flat_bytes, flat_words, mix, text_batches

# Labelled texts that training reads at most.
TRAINING_TEXTS = 12_000

STATISTICS = [
    "log_bytes", "word_bytes", "capitals", "digits", "symbols", "stops", "line_ends", "spaces", "beyond_ascii", "repeated_words", "distinct_words",
]

_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~!",
    "stops": b".,;:?",
    "line_ends": b"\n",
    "spaces": b" \t",
    "beyond_ascii": bytes(range(128, 256)),
}

# A condition is (statistic, whether the value exceeds the bound, bound).
Condition = tuple[str, bool, float]


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """``STATISTICS`` of each text: shares of its bytes or words, and sizes."""
    data, bounds = flat_bytes(column)
    size = np.maximum(np.diff(bounds), 1)
    out = {"log_bytes": np.log1p(np.diff(bounds))}
    for name, members in _CLASSES.items():
        table = np.zeros(256, dtype=np.int64)
        table[list(members)] = 1
        sums = np.append(0, np.cumsum(table[data]))
        out[name] = (sums[bounds[1:]] - sums[bounds[:-1]]) / size
    words, edges = flat_words(column)
    number = np.diff(edges)
    text = np.repeat(np.arange(len(number)), number)
    same = np.zeros(len(words), dtype=bool)
    same[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    own = np.unique(words ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    out["repeated_words"] = np.bincount(text[same], minlength=len(number)) / np.maximum(number, 1)
    out["distinct_words"] = np.bincount(text[own], minlength=len(number)) / np.maximum(number, 1)
    out["word_bytes"] = np.diff(bounds) / np.maximum(number, 1)
    return out


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` of every row and the statistics of its whole text; a null text counts as empty.

    The id may be of any type; a struct of all columns keeps whole rows together.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(found[s], pa.float64()) for s in STATISTICS)], ["id", *STATISTICS])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(measure, StructType([rows.schema["id"], *(StructField(s, DoubleType()) for s in STATISTICS)]))


def tree_rules(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int = 3) -> list[tuple[Condition, ...]]:
    """Grow one tree on random columns and return the path to each of its nodes."""
    rules: list[tuple[Condition, ...]] = []

    def grow(rows: np.ndarray, path: tuple[Condition, ...]) -> None:
        if path:
            rules.append(path)
        if len(path) == depth or len(rows) < 20 or y[rows].min() == y[rows].max():
            return
        best = (0.0, 0, 0.0)
        share = y[rows].mean()
        for j in rng.choice(x.shape[1], size=5, replace=False):
            for bound in np.unique(np.quantile(x[rows, j], np.linspace(0.03, 0.97, 20))):
                above = x[rows, j] > bound
                n = above.sum()
                if 5 <= n <= len(rows) - 5:
                    # Variance that the split explains.
                    gain = n * (len(rows) - n) * (y[rows][above].mean() - y[rows][~above].mean()) ** 2 / len(rows) ** 2
                    if gain > best[0]:
                        best = (gain, int(j), float(bound))
        if best[0] > 1e-4 * share:
            above = x[rows, best[1]] > best[2]
            for side in (True, False):
                grow(rows[above == side], (*path, (STATISTICS[best[1]], side, best[2])))

    grow(np.arange(len(y)), ())
    return rules


@dataclass(frozen=True)
class QualityModel:
    """Rules with their weights, and the bias."""

    rules: list[tuple[tuple[Condition, ...], float]]
    bias: float

    def score(self) -> Column:
        """Probability of good quality, as an expression over the columns ``STATISTICS``."""
        total = F.lit(self.bias)
        for path, weight in self.rules:
            holds = reduce(lambda a, b: a & b, [F.col(s) > bound if above else F.col(s) <= bound for s, above, bound in path])
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, penalty: float = 0.002, steps: int = 400, seed: int = 3) -> QualityModel:
    """Grow ``trees`` trees, then fit lasso logistic weights for all their rules by proximal gradient steps."""
    rng = np.random.default_rng(seed)
    found: dict[tuple[Condition, ...], None] = {}
    for _ in range(trees):
        rows = rng.choice(len(y), size=min(len(y), 2000), replace=True)
        found.update(dict.fromkeys(tree_rules(x[rows], y[rows], rng)))
    rules = list(found)
    place = {s: i for i, s in enumerate(STATISTICS)}
    holds = np.ones((len(y), len(rules)), dtype=np.float32)
    for r, path in enumerate(rules):
        for s, above, bound in path:
            holds[:, r] *= (x[:, place[s]] > bound) == above
    share = float(np.clip(y.mean(), 0.01, 0.99))
    weights, bias = np.zeros(len(rules), np.float32), float(np.log(share / (1 - share)))
    ahead, last = weights.copy(), 1.0
    # Step length from the largest curvature, by power iteration.
    v = np.ones(len(rules), np.float32)
    for _ in range(20 if rules else 0):
        v = holds.T @ (holds @ v)
        v /= np.linalg.norm(v) + 1e-9
    rate = 4 * len(y) / (float(np.linalg.norm(holds @ v)) ** 2 + len(y))
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(holds @ ahead + bias))) - y
        bias -= rate * float(error.mean())
        new = ahead - rate * (holds.T @ error) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        momentum = (1 + np.sqrt(1 + 4 * last**2)) / 2
        ahead = (new + (last - 1) / momentum * (new - weights)).astype(np.float32)
        weights, last = new.astype(np.float32), momentum
    return QualityModel([(path, float(w)) for path, w in zip(rules, weights, strict=True) if w], bias)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit a model on up to ``TRAINING_TEXTS`` texts with a label of 0 or 1, chosen by a hash of their id."""
    marked = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    chosen = marked.orderBy(F.xxhash64(F.col("id").cast("string")), "id").limit(TRAINING_TEXTS)
    texts = docs.join(F.broadcast(chosen.select(F.col("id").alias(id_col))), id_col, "left_semi").select(id_col, text_col)
    rows = with_statistics(texts, id_col, text_col).join(F.broadcast(chosen), "id").toPandas().sort_values(["id", *STATISTICS])
    if rows.empty:
        return QualityModel([], 0.0)
    return fit(rows[STATISTICS].to_numpy(), rows["label"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row and ``score``, the probability that its whole text is of good quality."""
    return with_statistics(docs, id_col, text_col).select(F.col("id").alias(id_col), model.score().alias("score"))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose score is ``least`` or more. No shuffle is needed."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return with_statistics(rows, "row", "text").where(model.score() >= least).select("id.*")
