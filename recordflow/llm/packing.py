"""Pack documents into training sequences of a fixed length with little waste.

Bin completion: the longest document left opens a sequence and is completed by
the filling that wastes least. Documents of one length are interchangeable, so
the search runs on the counts of each length, of which there are no more than
a sequence has tokens, however large the corpus; Spark then deals the documents
out to the places of the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.rolling import text_batches
from recordflow.llm.tokens import encoder
from recordflow.session import job_dir

# Steps of the search for a better plan than the best so far.
SEARCH_STEPS = 20_000
# Rows of one length are numbered in this many separate groups.
GROUPS = 64

Plan = list[tuple[tuple[int, ...], int]]


def fillings(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...]]:
    """All undominated fillings of ``room``, those that waste least first, then from long to short.

    A filling is undominated if nothing left fits in beside it: whatever is no
    longer than the waste must be part of it.
    """
    lengths = [int(n) for n in np.flatnonzero(counts[: room + 1])[::-1]]
    number = [int(counts[n]) for n in lengths]
    every, reach = (1 << (room + 1)) - 1, [1]

    def grow(left: int, first: int, chosen: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        if not left:
            yield chosen
            return
        for i in range(max(first, bisect_left(lengths, -left, key=lambda n: -n)), free):
            if not reach[free - i] >> left & 1:
                return
            n = lengths[i]
            for k in range(min(number[i], left // n), 0, -1):
                if reach[free - i - 1] >> (left - k * n) & 1:
                    yield from grow(left - k * n, i + 1, chosen + (n,) * k)

    free, forced = len(lengths), ()
    for waste in range(room + 1):
        while free and lengths[free - 1] <= waste:
            free -= 1
            if waste + sum(forced) + lengths[free] * number[free] > room:
                return
            forced, reach = (lengths[free],) * number[free] + forced, [1]
        if waste + sum(forced) > room:
            return
        # The sums, as bits, that the shortest 0, 1, 2, ... of the free lengths can make.
        for i in range(free - len(reach), -1, -1):
            sums, rest, step = reach[-1], min(number[i], room // lengths[i]), 1
            while rest and sums != every:
                step = min(step, rest)
                sums |= sums << (step * lengths[i]) & every
                rest, step = rest - step, 2 * step
            reach.append(sums)
        for chosen in grow(room - waste - sum(forced), 0, ()):
            yield chosen + forced


def best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Best-fit decreasing over counts of lengths: each document goes where it leaves least room."""
    opened: dict[tuple[int, ...], int] = {}
    room: dict[int, list[tuple[int, ...]]] = {}
    for n in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[n])
        while left:
            space = min((s for s in room if s >= n and room[s]), default=None)
            if space is None:
                filled, copies = (n,) * min(capacity // n, left), max(1, left // (capacity // n))
            else:
                old = room[space][-1]
                fits = min(space // n, left)
                copies = min(opened[old], left // fits)
                filled = old + (n,) * fits
                opened[old] -= copies
                if not opened[old]:
                    del opened[old]
                    room[space].pop()
            if filled not in opened:
                room.setdefault(capacity - sum(filled), []).append(filled)
            opened[filled] = opened.get(filled, 0) + copies
            left -= copies * (len(filled) - (0 if space is None else len(old)))
    return list(opened.items())


def plan_sequences(counts: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> Plan:
    """Sequences as (lengths, copies) that hold ``counts[n]`` documents of each length ``n``.

    Branch and bound: the longest document left is completed by each undominated
    filling in turn, as often as the counts allow, then half as often, and so on.
    A branch is left when the sequences used and the least that the rest needs
    reach the best plan so far, which is best-fit at first. Plans that take the
    first choice almost everywhere are tried before those that depart from it
    more. The search ends at the lower bound, when all plans have been tried, or
    after ``steps`` steps with the best plan.
    """
    weights = np.arange(len(counts))
    best = best_fit(counts, capacity)
    used = sum(copies for _, copies in best)
    # Documents over half a sequence need one each.
    least = lambda left: max(-(-int(left @ weights) // capacity), int(left[capacity // 2 + 1 :].sum()))
    floor, departures, more = least(counts), 0, True
    while more and steps > 0 and used > floor:
        more = False
        # What is left, the sequences used, the departures still allowed, and the plan as a chain from its end.
        stack: list[tuple[np.ndarray, int, int, tuple | None]] = [(counts, 0, departures, None)]
        while stack and steps > 0 and used > floor:
            steps -= 1
            left, so_far, allowed, plan = stack.pop()
            if so_far + least(left) >= used:
                continue
            if not left.any():
                best, used = [], so_far
                while plan:
                    plan, part = plan
                    best.append(part)
                continue
            longest = int(np.flatnonzero(left)[-1])
            others = left.copy()
            others[longest] -= 1
            nodes = []
            for i, filling in enumerate(islice(fillings(others, capacity - longest), allowed + 2)):
                kinds, each = np.unique((longest, *filling), return_counts=True)
                copies, cost = int((left[kinds] // each).min()), i
                while copies and cost <= allowed:
                    rest = left.copy()
                    rest[kinds] -= each * copies
                    nodes.append((rest, so_far + copies, allowed - cost, (plan, ((longest, *filling), copies))))
                    copies, cost = copies // 2, cost + 1
                more |= copies > 0
            stack += reversed(nodes)
        departures += 1
    return best


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the ids of whole texts, each with ``end_id`` after it, into pieces that fit a sequence.

    Returns ``id``, ``piece`` (from 0), ``start`` (ids before it in its text),
    ``length`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers). Texts of up to ``capacity`` ids stay whole; of a longer one only
    the first piece may be shorter. A null text counts as empty.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            ids, bounds = encoder(tokenizer).encode(batch.column("text"))
            data = memoryview(np.insert(ids, bounds[1:], end_id).astype("<u4").tobytes())
            sizes = np.diff(bounds) + 1
            number = -(-sizes // capacity)
            of = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
            stop = sizes[of] - (number[of] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            base = (np.cumsum(sizes) - sizes)[of]
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((base + start).tolist(), (base + stop).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(of)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(stop - start), pa.array(crc, pa.int64())],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(pieces, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Every piece gets a place; places in a sequence follow each other without
    gaps. Only the number of pieces of each length reaches the driver.
    ``pieces`` is read twice and must give the same rows each time.
    """
    group = F.pmod(F.xxhash64("id", "piece"), F.lit(GROUPS)).alias("_group")
    sizes = pieces.groupBy("length", group).count()
    before = sizes.select("length", "_group", (F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row.length] = row.n
    # Places by length: the rank of its first document, the sequence and the offset that document gets.
    places: dict[int, list[tuple[int, int, int]]] = {}
    given, sequence = np.zeros(capacity + 1, dtype=np.int64), 0
    for lengths, copies in plan_sequences(counts, capacity):
        offset = 0
        for n in lengths:
            places.setdefault(n, []).append((int(given[n]), sequence, offset))
            given[n] += copies
            offset += n
        sequence += copies
    tables = {n: np.array(p, dtype=np.int64).T for n, p in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequences, offsets = np.zeros(len(length), dtype=np.int64), np.zeros(len(length), dtype=np.int64)
            for n in np.unique(length).tolist():
                rows = length == n
                first, sequence, offset = tables[n]
                at = np.searchsorted(first, rank[rows], side="right") - 1
                sequences[rows], offsets[rows] = sequence[at] + rank[rows] - first[at], offset[at]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(sequences), pa.array(offsets)], [*(batch.schema.names[i] for i in kept), "sequence_id", "offset"]
            )

    inside = F.row_number().over(Window.partitionBy("length", "_group").orderBy("id", "piece")) - 1
    ranked = pieces.withColumn("_group", group).withColumn("_rank", inside).join(before, ["length", "_group"])
    ranked = ranked.select(*pieces.columns, (F.col("_rank") + F.col("_before")).alias("_rank"))
    layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{layout}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`token_pieces` of all documents with their places in sequences of ``capacity`` ids."""
    path = job_dir(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), capacity)
