"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its character n-grams, hashed into a
fixed number of buckets, and a linear softmax reads the language off that mean.
Both are trained together by stochastic gradient descent. As all of it is
linear, scoring needs one table of weights per bucket and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.rolling import flat_bytes, text_batches

BUCKETS = 1 << 13
NGRAMS = (3, 4)
# Training reads at most this many texts of each language, none longer than MAX_TRAINING_BYTES,
# and TRAINING_TEXTS in all: with very many languages, each has an equal share of these.
TEXTS_PER_LANGUAGE = 600
TRAINING_TEXTS = 30_000
MAX_TRAINING_BYTES = 100_000

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[ord("a") : ord("z") + 1] = _FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def ngram_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """The bucket of the ``length`` bytes from every position; case and non-letters of ASCII do not count."""
    folded = _FOLD[data]
    value = np.full(max(0, len(data) - length + 1), length, dtype=np.uint32)
    for i in range(length):
        value = value * np.uint32(0x01000193) ^ folded[i : len(data) - length + 1 + i]
    value *= np.uint32(0x9E3779B1)
    return (value >> np.uint32(32 - 13)).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` by bucket and language, ``bias``, and the temperature and floor of accepted scores."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    floor: float

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probabilities by text and language."""
        logits = np.zeros((len(bounds) - 1, len(self.languages)))
        total = np.zeros(len(bounds) - 1)
        for length in NGRAMS:
            rows = self.weights[ngram_buckets(data, length)]
            # Only n-grams inside one text count.
            stop = np.minimum(np.maximum(bounds[1:] - length + 1, bounds[:-1]), len(rows))
            some = np.flatnonzero(stop > bounds[:-1])
            if len(some):
                edges = np.stack([bounds[some], stop[some]], axis=1).reshape(-1)
                padded = np.vstack([rows, np.zeros((1, rows.shape[1]), rows.dtype)])
                logits[some] += np.add.reduceat(padded, edges, axis=0)[::2]
                total[some] += stop[some] - bounds[some]
        return softmax((logits / np.maximum(total, 1)[:, None] + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], langs: list[str], snippet: int = 300, size: int = 16, epochs: int = 12, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on snippets of the texts; a tenth of the texts calibrates the scores."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(langs))
    rows, labels, texts_of = [], [], []
    for i, (text, lang) in enumerate(zip(texts, langs, strict=True)):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        for _ in range(2):
            n = int(rng.integers(snippet // 10, snippet))
            at = int(rng.integers(0, max(1, len(data) - n)))
            counts = sum(np.bincount(ngram_buckets(data[at : at + n], k), minlength=BUCKETS) for k in NGRAMS)
            if counts.sum():
                rows.append((counts / counts.sum()).astype(np.float32))
                labels.append(languages.index(lang))
                texts_of.append(i)
    x, y, held = np.array(rows), np.array(labels), np.array(texts_of) % 10 == 0
    table = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    out, bias = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    train_rows = np.flatnonzero(~held)
    for epoch in range(epochs):
        rate = 30.0 * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(train_rows), max(1, len(train_rows) // 64)):
            mean = x[part] @ table
            error = softmax(mean @ out + bias)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            step = x[part].T @ (error @ out.T)
            out -= 0.02 * rate * mean.T @ error
            bias -= 0.01 * rate * error.sum(axis=0)
            table -= rate * step
    check = np.flatnonzero(held) if held.any() else np.arange(len(y))
    logits = x[check] @ table @ out + bias
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(check)), y[check]] + 1e-9).mean()
    temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    sure = softmax(logits / temperature)
    right = sure.argmax(axis=1) == y[check]
    floor = float(np.quantile(sure.max(axis=1)[right], 0.01)) if right.any() else 0.0
    return LanguageModel(languages, (table @ out).astype(np.float32), bias, temperature, floor)


def training_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], list[str]]:
    """Up to ``TEXTS_PER_LANGUAGE`` texts of each language and ``TRAINING_TEXTS`` in all, chosen by a hash of their id."""
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").where(F.octet_length("text") <= MAX_TRAINING_BYTES)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= TEXTS_PER_LANGUAGE)
    chosen = chosen.orderBy("n", "id").limit(TRAINING_TEXTS).select("id").distinct()
    found = rows.join(F.broadcast(chosen), "id", "left_semi").orderBy("id", "text", "lang").select("text", "lang").limit(TRAINING_TEXTS).collect()
    return [r.text for r in found], [r.lang for r in found]


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: id, ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    A null text, or one without a letter, gets ``und`` with score 0. ``accepted``
    is false where the score is lower than that of nearly all right answers in
    calibration; the best guess is given all the same.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            scores = model.scores(*flat_bytes(batch.column("text")))
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            best = np.where(letters, scores.max(axis=1), 0.0)
            names = np.where(letters, np.array(model.languages, dtype=object)[scores.argmax(axis=1)], "und")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.string()), pa.array(best), pa.array(letters & (best >= model.floor))],
                ["id", "lang_pred", "score", "accepted"],
            )

    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), text.rlike(r"\p{L}").alias("letters"))
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)
