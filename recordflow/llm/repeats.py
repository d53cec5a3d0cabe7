"""Find every stretch of text that occurs more than once, exactly, at corpus scale.

A *window* is a fixed number of consecutive symbols (words or bytes) of one
text. Emitting one row per window would shuffle many times the corpus, so
windows are judged in *runs* of neighbouring starts:

* The seed of a window is its least inner window of half the length or less,
  by fingerprint. Equal windows have equal seeds at equal places, and
  neighbouring windows mostly share one, so a run is all windows with the same
  seed.
* A run whose seed occurs once holds no repeated window and leaves.
* Runs with equal whole stretches repeat each other in full and are settled;
  one of them goes on as a stand-in.
* What is left, the runs at the edges of repeated passages, is cut into
  shorter runs about the same seed, down to single windows.

Texts are joined with the runs twice by key; both joins read one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.rolling import Stretches, flat_bytes, flat_words, leftmost_minima, mix, text_batches
from recordflow.llm.storage import stored
from recordflow.session import job_dir

_RUN = "key long, first int, last int, seed int, core long, whole long"


def word_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flat_words(column)


def byte_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flat_bytes(column)
    return mix(np.arange(1, 257, dtype=np.uint64))[data], bounds


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(key, id, text): rows equal in id and text share a key, others do not; null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.xxhash64(F.col(id_col).cast("string"), text).alias("key"), F.col(id_col).alias("id"), text.alias("text"))


def _rows(keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"key": keys, **{k: v.view(np.int64) if v.dtype == np.uint64 else v.astype(np.int32) for k, v in columns.items()}})


def seed_runs(texts: DataFrame, symbols: Callable, window: int, seed: int) -> DataFrame:
    """All windows of all texts as runs that share their least inner window of ``seed`` symbols."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            flat, bounds = symbols(batch.column("text"))
            if len(flat) < window:
                continue
            prints = Stretches(flat)
            inner = prints.all(seed)
            at = leftmost_minima(inner, window - seed + 1)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(at)]
            valid = np.arange(len(at)) + window <= bounds[text + 1]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1
            first, last = first[valid[first]], last[valid[first]]
            if len(first):
                base = bounds[text[first]]
                yield _rows(
                    batch.column("key").to_numpy()[text[first]],
                    first=first - base,
                    last=last - base,
                    seed=at[first] - base,
                    core=inner[at[first]],
                    whole=prints.at(first, last - first + window),
                )

    return texts.mapInArrow(runs, _RUN)


def shorter_runs(texts: DataFrame, undecided: DataFrame, symbols: Callable, window: int, seed_length: int, size: int) -> DataFrame:
    """Cut undecided runs at every ``size`` symbols before or after their seed.

    ``core`` is what all windows of a run have in common; single windows keep their seed there.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            flat, bounds = symbols(batch.column("text"))
            prints = Stretches(flat)
            lists = batch.column("runs")
            run = lists.flatten()
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            first, last, seed = (run.field(i).to_numpy().astype(np.int64) for i in range(3))
            # Block numbers count from the seed, so equal windows fall into equal blocks.
            low = (first - seed) // size
            blocks = (last - seed) // size - low + 1
            of = np.repeat(np.arange(len(run)), blocks)
            number = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            begin = seed[of] + number * size
            start, stop = np.maximum(first[of], begin), np.minimum(last[of], begin + size - 1)
            base = bounds[text[of]]
            yield _rows(
                batch.column("key").to_numpy()[text[of]],
                first=start,
                last=stop,
                seed=seed[of],
                core=prints.at(base + begin + size - 1, window - size + 1) if size > 1 else prints.at(base + seed[of], seed_length),
                whole=prints.at(base + start, window + (stop - start)),
            )

    return texts.join(undecided, "key").mapInArrow(runs, _RUN)


def _repeated(rows: DataFrame, by: list[str], path: str) -> DataFrame:
    """``rows`` whose values ``by`` occur more than once.

    Both sides of the join are tables, so Spark can split a frequent value over tasks.
    """
    return rows.join(stored(rows.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1").select(*by), path), by)


def _judge(runs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Repeated runs as (key, first, last), and the undecided runs of each text as a list."""
    kin = stored(_repeated(stored(runs, f"{path}/runs"), ["core"], f"{path}/cores"), f"{path}/kin")
    classes = stored(kin.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "seed")).alias("one")), f"{path}/classes")
    settled = kin.join(classes.where("n > 1").select("core", "whole"), ["core", "whole"]).select("key", "first", "last")
    mixed = _repeated(classes, ["core"], f"{path}/mixed")
    return settled, mixed.groupBy("one.key").agg(F.collect_list(F.struct("one.first", "one.last", "one.seed")).alias("runs"))


def repeated_stretches(texts: DataFrame, symbols: Callable, window: int, seed: int, sizes: tuple[int, ...]) -> DataFrame:
    """Add ``spans`` to the texts of :func:`keyed`: first and last start of runs of repeated windows.

    ``spans`` is null where nothing repeats; see :func:`merged`. ``seed``
    is the length of the first comparison and ``sizes`` the lengths of the
    shorter runs that follow, the last of which is 1.
    """
    spark = texts.sparkSession
    path = job_dir(spark, "repeats")
    settled, undecided = _judge(seed_runs(texts, symbols, window, seed), f"{path}/seed")
    found = [settled]
    for level, size in enumerate(sizes[:-1]):
        undecided = stored(undecided, f"{path}/undecided-{level}")
        settled, undecided = _judge(shorter_runs(texts, undecided, symbols, window, seed, size), f"{path}/{level}")
        found.append(settled)
    single = stored(shorter_runs(texts, stored(undecided, f"{path}/undecided"), symbols, window, seed, 1), f"{path}/single")
    # Windows are the same if two fingerprints are: that of the seed and that of the whole.
    found.append(_repeated(single, ["core", "whole"], f"{path}/repeated").select("key", "first", "last"))
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    spans = found[0].groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return texts.join(spans, "key", "left")


def merged(spans: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """Start and stop of the maximal stretches that the windows in ``spans`` cover, in order."""
    if not spans:
        return []
    firsts, lasts = (np.array([s[k] for s in spans]) for k in ("first", "last"))
    order = np.argsort(firsts, kind="stable")
    start, stop = firsts[order], np.maximum.accumulate(lasts[order] + window)
    new = np.ones(len(start), dtype=bool)
    new[1:] = start[1:] > stop[:-1]
    return list(zip(start[new].tolist(), stop[np.append(np.flatnonzero(new)[1:], len(stop)) - 1].tolist(), strict=True))
