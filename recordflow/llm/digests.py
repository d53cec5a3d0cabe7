"""Digests of long lists that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_digests(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(``key``, ``sha256``): the digest of each key's whole numbers, ascending and joined by commas.

    The numbers are sorted over all tasks and joined to pieces of text there, so
    the task that hashes a long list reads few rows, one after the other.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, values = batch.column("name"), batch.column("value")
            if not len(names):
                continue
            new = np.append(True, pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False))
            first = np.flatnonzero(new)
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(names)).astype(np.int32)), values.cast(pa.string()))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(first)), values.take(pa.array(first)), pc.binary_join(lists, ",")], ["name", "first", "text"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            names, digests = [], []
            for name, text in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if name == current:
                    state.update(b",")
                else:
                    if current is not None:
                        names.append(current)
                        digests.append(state.hexdigest())
                    current, state = name, hashlib.sha256()
                state.update(text.encode())
            yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string()), "sha256": pa.array(digests, pa.string())})
        if current is not None:
            yield pa.RecordBatch.from_pydict({"name": [current], "sha256": [state.hexdigest()]})

    named = rows.select(F.to_json(F.struct(key)).alias("name"), F.col(value).cast("long").alias("value"))
    cut = named.orderBy("name", "value").mapInArrow(pieces, "name string, first long, text string")
    found = cut.repartition("name").sortWithinPartitions("name", "first").mapInArrow(hashed, "name string, sha256 string")
    kind = f"struct<{key}: {rows.schema[key].dataType.simpleString()}>"
    return found.select(F.from_json("name", kind)[key].alias(key), "sha256")
