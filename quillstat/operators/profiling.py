"""Profiling operators: the distributed aggregates behind charts and summaries.

Each returns a small table (bins, quantiles, per-column figures).  The fact
table is always reduced by a grouped or global aggregation first; only the
reduced table is reshaped, so nothing row-sized reaches a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.operators.quantiles import exact_quantiles


def distinct_counts(df: DataFrame, columns: Sequence[str], null_is_value: bool = True) -> DataFrame:
    """Exact number of distinct values per column; a null counts as one more value if present."""
    aggs = []
    for c in columns:
        n = F.count_distinct(F.col(c))
        if null_is_value:
            n = n + F.max(F.col(c).isNull().cast("int"))
        aggs.append(F.coalesce(n, F.lit(0)).cast("bigint").alias(c))
    return df.agg(*aggs)


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.005, null_is_value: bool = True) -> DataFrame:
    """HyperLogLog++ estimates of distinct values per column, as doubles."""
    aggs = []
    for c in columns:
        n = F.approx_count_distinct(F.col(c), rsd)
        if null_is_value:
            n = n + F.max(F.col(c).isNull().cast("int"))
        aggs.append(F.coalesce(n, F.lit(0)).cast("double").alias(c))
    return df.agg(*aggs)


def break_bin(value: Column, breaks: Sequence[float]) -> Column:
    """1-based index of the right-closed bin holding ``value``; the first bin also holds its lower edge."""
    expr = None
    for i in range(1, len(breaks)):
        cond = (value <= F.lit(float(breaks[i]))) & (value >= F.lit(float(breaks[0])))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def round_breaks(low: float, high: float, rows: int) -> list[float]:
    """Evenly spaced round numbers that enclose ``low`` to ``high``.

    About ``log2(rows) + 1`` bins; their width is 1, 2 or 5 times a power of ten, whichever comes closest to that number.
    """
    wanted = math.ceil(math.log2(max(rows, 1)) + 1)
    span = high - low or abs(high) or 1.0
    power = math.floor(math.log10(span / wanted))
    steps = [Decimal(m).scaleb(power) for m in (1, 2, 5, 10)]
    step = min(steps, key=lambda s: abs(math.log(span / wanted / float(s))))
    first = math.floor(Decimal(low) / step)
    last = max(math.ceil(Decimal(high) / step), first + 1)
    return [float(i * step) for i in range(first, last + 1)]


def histogram(df: DataFrame, column: str, breaks: Sequence[float] | None = None) -> DataFrame:
    """``(bin, lower, upper, n, share)`` for every bin between consecutive breaks, empty bins included.

    Without breaks, round ones are chosen by the range and number of the values; no value, no bin.
    """
    spark = df.sparkSession
    if breaks is None:
        finite = F.when(F.abs(F.col(column)) < float("inf"), F.col(column))
        row = df.agg(F.min(finite).alias("low"), F.max(finite).alias("high"), F.count(finite).alias("n")).first()
        breaks = round_breaks(float(row["low"]), float(row["high"]), row["n"]) if row["n"] else []
    if len(breaks) < 2:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint, share double")
    counts = df.select(break_bin(F.col(column), breaks).alias("bin")).where(F.col("bin").isNotNull()).groupBy("bin").count()
    total = df.where(F.col(column).isNotNull()).count()  # values outside the breaks count too
    edges = spark.createDataFrame(
        [(i, float(breaks[i - 1]), float(breaks[i])) for i in range(1, len(breaks))], "bin int, lower double, upper double"
    )
    table = edges.join(counts, "bin", "left").select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).alias("n"))
    return table.select("bin", "lower", "upper", "n", (F.col("n") / F.lit(total or None)).cast("double").alias("share"))


def log_count_histogram(df: DataFrame, key: str, bins: int = 25) -> DataFrame:
    """Rows per key, binned on a log10 axis into ``bins`` equal bins from the least to the greatest.

    ``(bin, lower_count, upper_count, n_keys, n_ratings)``; the greatest
    count falls in the last bin; when every key has the same count all keys
    are in bin 0.
    """
    spark = df.sparkSession
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c")).select(F.log10(F.col("c")).alias("x"), "c")
    bounds = per_key.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        empty = grid.select("bin", F.lit(None).cast("double").alias("lower_count"), F.lit(None).cast("double").alias("upper_count"))
        return empty.select("*", F.lit(0).cast("bigint").alias("n_keys"), F.lit(0).cast("bigint").alias("n_ratings"))
    width = (hi - lo) / bins
    if width > 0:
        raw = F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int")
        b = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    else:
        b = F.lit(0)
    counted = per_key.select(b.alias("bin"), "c").groupBy("bin").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("c").alias("n_ratings")
    )
    edges = grid.select(
        "bin",
        F.pow(F.lit(10.0), F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower_count"),
        F.pow(F.lit(10.0), F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper_count"),
    )
    return edges.join(counted, "bin", "left").select(
        "bin",
        "lower_count",
        "upper_count",
        F.coalesce(F.col("n_keys"), F.lit(0)).cast("bigint").alias("n_keys"),
        F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
    )


def long_form(df: DataFrame, ids: Sequence[str], measures: Sequence[str], variable: str = "variable", value: str = "value") -> DataFrame:
    """Unpivot ``measures`` to ``(ids..., variable, value)`` rows, nulls kept."""
    return df.unpivot(list(ids), list(measures), variable, value)


def _quartile_table(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``(variable, q1, median, q3)`` from exact order statistics; one small row per measure."""
    q = exact_quantiles(df, measures, [0.25, 0.5, 0.75])
    rows = [(m, q[(m, 0.25)], q[(m, 0.5)], q[(m, 0.75)]) for m in measures]
    return df.sparkSession.createDataFrame(rows, "variable string, q1 double, median double, q3 double")


def exact_quartile_summary(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per measure: min, q1, median, mean, q3, max and null count over non-null values.

    Quartiles interpolate linearly at position (n - 1) p and are exact; they
    come from histogram refinement (``quillstat.operators.quantiles``), so no
    task ever holds a whole column.
    """
    long = long_form(df, [], measures)
    simple = long.groupBy("variable").agg(
        F.min("value").alias("min"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("n_null"),
    )
    return simple.join(F.broadcast(_quartile_table(df, measures)), "variable").select(
        "variable", "min", "q1", "median", "mean", "q3", "max", "n_null"
    )


def approx_quartile_summary(df: DataFrame, measures: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per measure: exact min and max, approximate q1, median, q3 (rank error 1/accuracy), nulls.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so it scales to any column size.
    """
    long = long_form(df, [], measures)
    return long.groupBy("variable").agg(
        F.min("value").alias("min"),
        F.percentile_approx(F.col("value"), [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("n_null"),
    ).select(
        "variable", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max", "n_null"
    )


def boxplot_stats(df: DataFrame, measures: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Per measure: quartiles, IQR, whiskers at the furthest values within the fences, outliers, maximum.

    Exact quartiles first (one small row per measure), then the fences,
    broadcast, drive one conditional min / max / count aggregation.
    """
    long = long_form(df, [], measures).where(F.col("value").isNotNull())
    quart = _quartile_table(df, measures).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = quart.select(
        "variable", (F.col("q1") - whisker * F.col("iqr")).alias("_lo"), (F.col("q3") + whisker * F.col("iqr")).alias("_hi")
    )
    v = F.col("value")
    inside_lo = v >= F.col("_lo")
    inside_hi = v <= F.col("_hi")
    tails = long.join(F.broadcast(fences), "variable").groupBy("variable").agg(
        F.min(F.when(inside_lo, v)).alias("lower_whisker"),
        F.max(F.when(inside_hi, v)).alias("upper_whisker"),
        F.count_if(~inside_lo | ~inside_hi).cast("bigint").alias("n_outliers"),
        F.max(v).alias("max_value"),
    )
    return F.broadcast(quart).join(tails, "variable").select(
        "variable", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers", "max_value"
    )


def range_scaled(df: DataFrame, ids: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Long form with ``scaled = (value - min) / (max - min)`` per measure; null for a constant measure."""
    ranges = df.agg(*[F.min(c).alias(f"{c}__lo") for c in measures], *[F.max(c).alias(f"{c}__hi") for c in measures]).first()
    parts = []
    for c in measures:
        lo, hi = ranges[f"{c}__lo"], ranges[f"{c}__hi"]
        span = None if lo is None or hi is None else hi - lo
        scaled = (F.col(c) - F.lit(lo)) / F.lit(span) if span else F.lit(None).cast("double")
        parts.append(F.struct(F.lit(c).alias("variable"), F.col(c).alias("value"), scaled.alias("scaled")))
    return df.select(*ids, F.inline(F.array(*parts)))


def equal_width_bin(value: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """``floor(bins (v - lo) / (hi - lo))`` with the maximum in the last bin; bin 0 when constant."""
    if lo is None or hi is None or hi == lo:
        return F.lit(0)
    raw = F.floor(F.lit(float(bins)) * (value - F.lit(lo)) / F.lit(hi - lo)).cast("int")
    return F.least(raw, F.lit(bins - 1))


def pair_density(df: DataFrame, features: Sequence[str], label: str, bins: int = 20) -> DataFrame:
    """Counts by ``(x_var, y_var, x_bin, y_bin, label)`` for every ordered pair of features.

    Each row becomes one record per feature pair (a fixed, small fan-out),
    which a partial aggregation collapses to the occupied cells.
    """
    ranges = df.agg(*[F.min(c).alias(f"{c}__lo") for c in features], *[F.max(c).alias(f"{c}__hi") for c in features]).first()
    binned = df.select(
        F.col(label),
        *[equal_width_bin(F.col(c), ranges[f"{c}__lo"], ranges[f"{c}__hi"], bins).alias(f"{c}__bin") for c in features],
    )
    pairs = [
        F.struct(F.lit(a).alias("x_var"), F.lit(b).alias("y_var"), F.col(f"{a}__bin").alias("x_bin"), F.col(f"{b}__bin").alias("y_bin"))
        for i, a in enumerate(features)
        for b in features[i + 1 :]
    ]
    exploded = binned.select(F.col(label), F.inline(F.array(*pairs)))
    return exploded.groupBy("x_var", "y_var", "x_bin", "y_bin", label).agg(F.count(F.lit(1)).alias("n")).select(
        "x_var", "y_var", F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), label, "n"
    )


def structure_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, SQL type, row count, nulls, distinct non-null values, levels of strings."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"{f.name}__null"))
        aggs.append(F.count_distinct(F.col(f.name)).alias(f"{f.name}__distinct"))
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields, start=1):
        is_string = f.dataType.simpleString() == "string"
        rows.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("name"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.col("__rows").cast("bigint").alias("n_rows"),
                F.col(f"{f.name}__null").cast("bigint").alias("n_null"),
                F.col(f"{f.name}__distinct").cast("bigint").alias("n_distinct"),
                (F.col(f"{f.name}__distinct").cast("bigint") if is_string else F.lit(None).cast("bigint")).alias("n_levels"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))
