"""Remove strings of bytes that occur more than once anywhere in a corpus.

A suffix array would sort every byte position by growing prefixes. Here a
position is compared by the names of its prefixes (64-bit fingerprints) at
growing lengths, and leaves as soon as its prefix is unique; see
:mod:`recordflow.llm.repeats` for how neighbouring positions are judged at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from recordflow.llm.repeats import byte_symbols, keyed, merged, repeated_stretches


def drop_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are compared as UTF-8; matches never cross rows. Returns one row per
    input row: the id, ``n_bytes``, ``n_removed``, ``removed`` (start and stop of
    each removed run, in bytes) and ``kept`` (the remaining bytes, which may
    begin or end inside a character). Strings are judged on the input, in other
    rows and in the same one, so all copies go. A null, empty or short text
    loses nothing; other columns are not looked at.
    """
    if length < 8:
        raise ValueError("strings have 8 bytes at least")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = text.as_py().encode()
                cuts = merged(spans.as_py(), length)
                edges = [0, *(x for cut in cuts for x in cut), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "stop": b} for a, b in cuts])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array([n - len(k) for n, k in zip(sizes, kept, strict=True)], pa.int64()),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    pa.array(kept, pa.binary()),
                ],
                ["id", "n_bytes", "n_removed", "removed", "kept"],
            )

    texts = keyed(docs, id_col, text_col)
    found = repeated_stretches(texts, byte_symbols, length, seed=length // 4, sizes=(max(2, length // 20), 1))
    kind = docs.schema[id_col].dataType.simpleString()
    out = found.select("id", "text", "spans").mapInArrow(
        keep, f"id {kind}, n_bytes long, n_removed long, removed array<struct<start: int, stop: int>>, kept binary"
    )
    return out.withColumnRenamed("id", id_col)
