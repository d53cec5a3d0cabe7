"""Positional parsing of delimited lines into typed columns, and reject splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.typed import fields, parse_long


def parse_records(df: DataFrame, schema: T.StructType, line: str = "line", sep: str = "\t", reason: str = "reason") -> DataFrame:
    """Add one column per schema field, taken by position from ``line``.

    The line is split on every ``sep`` after trailing empty fields are
    dropped; it needs at least one field per column (extra fields are
    ignored). String columns take the field verbatim; LONG and INT columns
    take an optional sign and ASCII digits within range, nothing else.
    ``reason`` names the first failure (``'fields'`` or ``'<column>'``) and
    is null for a parsed row, whose typed columns are then all set.
    """
    parts = fields(F.col(line), sep)
    values, checks = [], []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            v = parse_long(raw)
            if isinstance(f.dataType, T.IntegerType):
                v = F.when(v.between(-(2**31), 2**31 - 1), v.cast("int"))
            checks.append((f.name, v.isNull()))
        elif isinstance(f.dataType, T.StringType):
            v = raw
        else:
            raise TypeError(f"column {f.name}: only string and integer columns are parsed")
        values.append((f.name, v))
    why = F.when(F.size(parts) < len(schema.fields), F.lit("fields"))
    for name, bad in checks:
        why = why.when(bad, F.lit(name))
    out = df.withColumn(reason, why)
    ok = F.col(reason).isNull()
    return out.select("*", *[F.when(ok, v).alias(n) for n, v in values])


def split_rejects(df: DataFrame, reason: str = "reason", name: str = "rejects") -> tuple[DataFrame, DataFrame, Observation]:
    """``(good, rejects, counts)``: rows without and with a ``reason``.

    ``counts`` is filled by the first action over ``good`` with the numbers
    of good and rejected rows, counted in the same pass, without a second
    job over the input.
    """
    obs = Observation(name)
    watched = df.observe(
        obs,
        F.count_if(F.col(reason).isNull()).alias("good"),
        F.count_if(F.col(reason).isNotNull()).alias("rejected"),
    )
    return watched.where(F.col(reason).isNull()), df.where(F.col(reason).isNotNull()), obs
