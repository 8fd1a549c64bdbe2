"""Table verbs whose semantics differ from Spark's defaults.

* Joins on shared column names, where a null key matches a null key (as in
  data-frame libraries that treat a missing value as a value); Spark's plain
  equality never matches nulls.  Null-safe equality still plans as an
  equi-join, so these shuffle by key (or broadcast a small side) as usual.
* Appending rows by name where a column missing on one side becomes null.
* Casting where an unparsable value becomes null instead of an error.
* Filling a column's nulls with its mean over the rows being scored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_columns(x: DataFrame, y: DataFrame) -> list[str]:
    return [c for c in x.columns if c in set(y.columns)]


def _null_safe(x: DataFrame, y: DataFrame, keys: Sequence[str], suffix: str) -> tuple[DataFrame, F.Column]:
    renamed = y.select(*[F.col(c).alias(f"{c}{suffix}") if c in keys else F.col(c) for c in y.columns])
    cond = None
    for k in keys:
        term = x[k].eqNullSafe(renamed[f"{k}{suffix}"])
        cond = term if cond is None else cond & term
    return renamed, cond


def left_join_natural(x: DataFrame, y: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``x`` with the matching columns of ``y`` (on shared names by default); null keys match."""
    keys = list(keys or shared_columns(x, y))
    renamed, cond = _null_safe(x, y, keys, "__y")
    joined = x.join(renamed, cond, "left")
    return joined.select(*[x[c] for c in x.columns], *[renamed[c] for c in y.columns if c not in keys])


def semi_join_keys(x: DataFrame, y: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``x`` whose keys occur in ``y``; never multiplied; null keys match."""
    renamed, cond = _null_safe(x, y.select(*keys).distinct(), keys, "__y")
    return x.join(renamed, cond, "left_semi")


def anti_join_natural(x: DataFrame, y: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``x`` with no match in ``y`` on all shared columns; duplicates in ``x`` survive."""
    keys = list(keys or shared_columns(x, y))
    renamed, cond = _null_safe(x, y.select(*keys).distinct(), keys, "__y")
    return x.join(renamed, cond, "left_anti")


def union_rows(*frames: DataFrame) -> DataFrame:
    """Append rows by column name, keeping duplicates; a column missing on one side is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def cast_columns(df: DataFrame, types: Mapping[str, str], names: Mapping[str, str] | None = None) -> DataFrame:
    """Cast (and optionally rename) columns; a value that does not parse becomes null."""
    names = names or {}
    return df.select(
        *[
            (F.col(c).try_cast(types[c]) if c in types else F.col(c)).alias(names.get(c, c))
            for c in df.columns
        ]
    )


def impute_batch_mean(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Fill nulls of ``column`` with its mean over ``df`` itself (the batch being scored).

    The mean is one global aggregate read back as a literal, so the fill is a
    plain projection afterwards.
    """
    mean = df.agg(F.avg(column)).first()[0]
    return df.withColumn(out or column, F.coalesce(F.col(column), F.lit(mean).cast("double")))
