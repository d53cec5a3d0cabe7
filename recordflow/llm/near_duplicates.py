"""Join documents whose word n-grams have a Jaccard similarity above a threshold.

Chosen path: a text is reduced to the least hash of its n-grams under many hash
functions, so two texts agree in each with a probability equal to their
similarity. A run splits all texts again and again on one such token, each time
keeping those together that share it, until a bucket is small; then all its
pairs are looked at. Runs are repeated until a pair at the threshold meets with
the wanted probability even if its buckets never get small. Sketches of one bit
a token set aside pairs that are far from similar; groups of the others are
compared exactly, in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.rolling import Stretches, flat_words, mix, text_batches
from recordflow.llm.storage import stored
from recordflow.session import job_dir

# Tokens that one path splits on at most.
DEPTH = 6
# Texts in a bucket that is not split further.
SMALL = 32
# Bits kept of each token after the first: enough to split a bucket into thousands.
TOKEN_BITS = 12
# Probability that the sketches set aside a pair at the threshold.
SKETCH_LOSS = 1e-9
# Probability that a pair at the threshold is found.
RECALL = 0.9999
# Texts compared with each other in one piece.
TILE = 256


def runs_for(threshold: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at ``threshold`` has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``n`` consecutive words by text, sorted, and the bounds of the texts.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    words, bounds = flat_words(column)
    number = np.diff(bounds)
    prints = Stretches(words)
    count = np.where(number >= n, number - n + 1, np.minimum(number, 1))
    text = np.repeat(np.arange(len(number)), count)
    start = bounds[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    values = prints.at(start, np.minimum(number[text], n))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(number) + 1))


def differing_bits(threshold: float, bits: int) -> int:
    """Bits of ``bits`` in which sketches of a pair at ``threshold`` differ at most, but for ``SKETCH_LOSS``."""
    differ, most = (1 - threshold) / 2, bits
    above = differ**bits
    while most > 0 and above <= SKETCH_LOSS:
        most -= 1
        above += math.comb(bits, most) * differ**most * (1 - differ) ** (bits - most)
    return most


def bucket_paths(values: np.ndarray, bounds: np.ndarray, runs: int, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each non-empty text: the first bucket of each run, the tokens that split it further, and the sketch."""
    some = np.flatnonzero(np.diff(bounds))
    first, later = np.zeros((2, len(some), runs), dtype=np.uint64)
    bits = np.zeros((len(some), -(-runs * depth // 64) * 64), dtype=np.uint8)
    for run in range(runs):
        for level in range(depth):
            salt = mix(np.array([run * depth + level + 1], dtype=np.uint64))
            token = mix(np.minimum.reduceat(mix(values ^ salt), bounds[some]))
            bits[:, run * depth + level] = token & np.uint64(1)
            if level:
                later[:, run] |= (token >> np.uint64(64 - TOKEN_BITS)) << np.uint64(TOKEN_BITS * (level - 1))
            else:
                first[:, run] = token + np.uint64(run)
    return first, later, np.packbits(bits, axis=1).view(np.uint64)


def near_duplicate_links(
    docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = RECALL, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: the id, ``class_id``, ``links`` and ``text_copies``.

    Two documents are linked if their sets of ``n`` consecutive words have a
    Jaccard similarity of ``threshold`` or more; words are compared exactly.
    ``class_id`` is the least id that can be reached over links (the own id
    where there are none), ``links`` the number of other documents linked
    directly, copies included, and ``text_copies`` the number of rows with the
    same text. A null text counts as empty; texts without words are linked with
    nothing but their copies. Rows without an id are left out.
    """
    spark, path = docs.sparkSession, job_dir(docs.sparkSession, "near-duplicates")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).where("id IS NOT NULL")
    members = rows.select("id", F.sha2("text", 256).alias("digest"))
    # Equal texts go on as one, named by its least id.
    members.groupBy("digest").agg(F.min("id").alias("one"), F.count("*").alias("copies")).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    runs = runs_for(threshold, recall)
    kind = rows.schema["id"].dataType.simpleString()

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            values, bounds = shingles(batch.column("text"), n)
            ids = batch.column("id").take(pa.array(np.flatnonzero(np.diff(bounds))))
            lists = [
                pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.reshape(-1).view(np.int64)))
                for found in bucket_paths(values, bounds, runs, DEPTH)
            ]
            yield pa.RecordBatch.from_arrays([ids, *lists], ["id", "first", "later", "sketch"])

    rows.mapInArrow(paths, f"id {kind}, first array<long>, later array<long>, sketch array<long>").write.parquet(f"{path}/paths")
    # One of each text is enough to meet others.
    found = spark.read.parquet(f"{path}/paths").join(texts.select(F.col("one").alias("id")), "id", "left_semi")
    met = connected_components(_meetings(found, differing_bits(threshold, runs * DEPTH), path))
    _compare(rows, texts, met, threshold, n, path)
    links = spark.read.parquet(f"{path}/links")
    classes = connected_components(links.select(F.explode("ties").alias("b"), F.col("one").alias("a")).select("a", "b"))
    counts = links.groupBy("one").agg(F.sum("links").alias("near"))
    named = texts.join(counts, "one", "left").join(classes.withColumnRenamed("node", "one"), "one", "left")
    return members.join(named, "digest").select(
        F.col("id").alias(id_col),
        F.coalesce("component", "one").alias("class_id"),
        (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.col("copies").alias("text_copies"),
    )


def _meetings(found: DataFrame, differing: int, path: str) -> DataFrame:
    """Pairs (a, b) that tie together all texts that met and whose sketches differ in up to ``differing`` bits.

    Buckets that are still large after the last token are tied to their least text instead.
    """
    rows = found.select("id", F.explode(F.arrays_zip("first", "later")).alias("at")).select("id", F.col("at.first").alias("bucket"), F.col("at.later").alias("later"))
    small = []
    for level in range(DEPTH):
        sizes = stored(rows.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("least")).where("size > 1"), f"{path}/sizes-{level}")
        shared = stored(rows.join(sizes, "bucket"), f"{path}/level-{level}")
        small.append(shared.where(F.col("size") <= SMALL).select("id", "bucket", F.lit(level).alias("level")))
        large = shared.where(F.col("size") > SMALL)
        token = F.col("later").bitwiseAND(F.lit((1 << TOKEN_BITS) - 1))
        rows = large.select("id", F.xxhash64("bucket", token).alias("bucket"), F.shiftrightunsigned("later", TOKEN_BITS).alias("later"))
    buckets = reduce(DataFrame.unionByName, small).groupBy("level", "bucket").agg(F.collect_list("id").alias("ids"))
    others = lambda a: F.transform(F.filter("ids", lambda b: b < a), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = buckets.select(F.explode(F.flatten(F.transform("ids", others))).alias("pair")).select("pair.a", "pair.b").distinct()
    one, other = (found.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    bits = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    close = pairs.join(one, "a").join(other, "b").where(bits <= differing).select("a", "b")
    return close.unionByName(large.select(F.col("id").alias("a"), F.col("least").alias("b")))


def _compare(rows: DataFrame, texts: DataFrame, met: DataFrame, threshold: float, n: int, path: str) -> None:
    """Write, for texts that met, the number of documents linked (``links``) and some of them (``ties``).

    The texts of a group are dealt to tiles of about ``TILE``, and every pair of
    tiles is compared in one task: a group of any size spreads over many.
    ``ties`` connect all texts that links connect, with one row per text and tile.
    """
    groups = met.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    kin = texts.join(met, texts["one"] == met["node"]).join(groups, "component").select("one", "copies", "component", "tiles")
    tile = F.pmod(F.xxhash64("one"), F.col("tiles")).cast("int")
    # Tile t meets every tile u: the pair is keyed by the lower and the higher number.
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda u: F.struct(F.least(u, F.col("tile")).alias("low"), F.greatest(u, F.col("tile")).alias("high")))
    found = rows.join(kin, rows["id"] == kin["one"]).dropDuplicates(["one"]).withColumn("tile", tile)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            values, bounds = shingles(batch.column("text"), n)
            data = values.tobytes()
            cut = [data[8 * a : 8 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            names = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(cut, pa.binary())], [*names, "grams"])

    kind = rows.schema["id"].dataType.simpleString()
    layout = f"one {kind}, copies long, component {kind}, tiles int, tile int, grams binary"
    hashed = found.select("one", "copies", "component", "tiles", "tile", "text").mapInArrow(sets, layout)

    def links(part: pd.DataFrame) -> pd.DataFrame:
        low, high = int(part["low"].iloc[0]), int(part["high"].iloc[0])
        part = part.sort_values("one", ignore_index=True)
        side = part["tile"].to_numpy()
        left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
        sets = [np.frombuffer(g, dtype=np.uint64) for g in part["grams"]]
        sizes = np.array([len(s) for s in sets])
        terms, of = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        common = np.zeros((len(left), len(right)), dtype=np.float32)
        # Shared n-grams of all pairs, some thousand n-grams at a time.
        order = np.argsort(of, kind="stable")
        of, owner = of[order], owner[order]
        for first in range(0, len(terms), 4096):
            a, b = np.searchsorted(of, [first, first + 4096])
            holds = np.zeros((len(sets), 4096), dtype=np.float32)
            holds[owner[a:b], of[a:b] - first] = 1
            common += holds[left] @ holds[right].T
        near = common >= threshold * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-6
        near &= left[:, None] != right[None, :]
        copies, names = part["copies"].to_numpy(), part["one"].to_numpy()
        total = np.zeros(len(part), dtype=np.int64)
        total[left] += near @ copies[right]
        if low != high:
            total[right] += near.T @ copies[left]
        ties: list[list] = [[] for _ in range(len(part))]
        seen = np.arange(len(part))
        # Links that connect what was not connected yet are enough for the classes.
        for i, j in zip(*np.nonzero(near), strict=True):
            a, b = seen[left[i]], seen[right[j]]
            if a != b:
                seen[seen == max(a, b)] = min(a, b)
                ties[left[i]].append(names[right[j]])
        return pd.DataFrame({"one": names, "links": total, "ties": ties})

    paired = hashed.withColumn("pair", F.explode(pairs)).select("one", "copies", "component", "tile", "grams", "pair.low", "pair.high")
    paired.groupBy("component", "low", "high").applyInPandas(links, f"one {kind}, links long, ties array<{kind}>").write.parquet(f"{path}/links")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one document left of each class of :func:`near_duplicate_links`.

    The document with the least id stays. Rows without an id stay too.
    """
    found = near_duplicate_links(docs, threshold, n, id_col=id_col, text_col=text_col)
    others = found.where(F.col(id_col) != F.col("class_id")).select(id_col)
    return docs.join(others, id_col, "left_anti").select(*docs.columns)
