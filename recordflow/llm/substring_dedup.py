"""Remove passages of words that occur more than once anywhere in a corpus.

Level-wise doubling: windows of a quarter of the length are compared first. Those
that repeat are extended to twice their length and compared again, up to the full
length or until none is left; see :mod:`recordflow.llm.repeats`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from recordflow.llm.repeats import keyed, merged, repeated_stretches, word_symbols


def drop_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts anywhere else.

    Returns one row per input row: the id, ``n_words``, ``n_removed``,
    ``removed`` (start and stop of each removed stretch, in words) and ``kept``
    (the remaining words joined by one space). Words are runs of characters
    other than ASCII white space, compared exactly. Windows are judged on the
    input, in other rows and in the same one, so all copies of a passage go.
    A null, empty or short text loses nothing; other columns are not looked at.
    """
    if window < 2:
        raise ValueError("a window has two words at least")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = text.as_py().encode().split()
                cuts = merged(spans.as_py(), window)
                totals.append(len(words))
                removed.append([{"start": a, "stop": b} for a, b in cuts])
                for a, b in reversed(cuts):
                    del words[a:b]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(totals, pa.int64()),
                    pa.array([sum(c["stop"] - c["start"] for c in r) for r in removed], pa.int64()),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    pa.array(kept, pa.string()),
                ],
                ["id", "n_words", "n_removed", "removed", "kept"],
            )

    texts = keyed(docs, id_col, text_col)
    quarter = (window + 3) // 4
    # Runs of this size have windows of twice the quarter in common; the last step compares whole windows.
    found = repeated_stretches(texts, word_symbols, window, seed=quarter, sizes=(max(1, window - 2 * quarter + 1), 1))
    kind = docs.schema[id_col].dataType.simpleString()
    out = found.select("id", "text", "spans").mapInArrow(
        keep, f"id {kind}, n_words long, n_removed long, removed array<struct<start: int, stop: int>>, kept string"
    )
    return out.withColumnRenamed("id", id_col)
