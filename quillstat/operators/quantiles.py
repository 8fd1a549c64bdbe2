"""Exact quantiles by histogram refinement, without holding a column in one task.

``percentile`` keeps every distinct value of a group in one buffer, so for a
continuous column the whole column meets in one task.  Here each wanted
order statistic (rank ``r`` of a variable) is found by narrowing a value
range:

* count the rows of the range in ``BINS`` equal-width bins (a partial
  aggregation, so every task sends at most ``BINS`` small records);
* keep the bin where the running count passes ``r``, with its least and
  greatest value, and the rank left inside it;
* stop when that bin holds a single distinct value.

Each round reads only the rows still inside some target's range, which
shrinks by about ``BINS`` per round; a value repeated by a third of the rows
ends the search at once.  Quantiles interpolate linearly at position
``(n - 1) p`` between neighbouring order statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.session import cut_lineage

BINS = 4096


def order_statistics(long: DataFrame, targets: list[tuple[str, int]]) -> dict[tuple[str, int], float]:
    """Values at 0-based ranks: ``targets`` are (variable, rank) over ``long(variable, value)`` without nulls."""
    spark = long.sparkSession
    wanted = sorted(set(targets))
    if not wanted:
        return {}
    bounds = {r["variable"]: (r["lo"], r["hi"]) for r in long.groupBy("variable").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    # State per target: value range [lo, hi] holding it and its rank among the rows of that range.
    state = {t: (bounds[t[0]][0], bounds[t[0]][1], t[1]) for t in wanted}
    found: dict[tuple[str, int], float] = {}
    active = long
    while True:
        open_targets = [t for t in wanted if t not in found]
        for t in open_targets:
            lo, hi, _need = state[t]
            if lo == hi:
                found[t] = lo
        open_targets = [t for t in wanted if t not in found]
        if not open_targets:
            break
        table = spark.createDataFrame(
            [(i, t[0], float(state[t][0]), float(state[t][1]), int(state[t][2])) for i, t in enumerate(open_targets)],
            "tid int, variable string, lo double, hi double, need bigint",
        )
        rows = active.join(F.broadcast(table), "variable").where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
        span = F.col("hi") - F.col("lo")
        raw = F.floor((F.col("value") - F.col("lo")) / span * F.lit(BINS)).cast("int")
        binned = rows.select("tid", "need", F.least(F.greatest(raw, F.lit(0)), F.lit(BINS - 1)).alias("bin"), "value")
        hist = binned.groupBy("tid", "need", "bin").agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax")
        )
        running = Window.partitionBy("tid").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("cum", F.sum("n").over(running))
        chosen = hist.where(F.col("cum") > F.col("need")).groupBy("tid").agg(
            F.min_by(F.struct("vmin", "vmax", (F.col("need") - F.col("cum") + F.col("n")).alias("left")), F.col("bin")).alias("b")
        )
        before = dict(state)
        for r in chosen.collect():
            t = open_targets[r["tid"]]
            state[t] = (r["b"]["vmin"], r["b"]["vmax"], r["b"]["left"])
        if state == before:
            raise ValueError("quantiles need finite values")
        # Continue from the rows still inside some target's range only.
        keep_rows = None
        for t in open_targets:
            lo, hi, _need = state[t]
            cond = (F.col("variable") == F.lit(t[0])) & (F.col("value") >= F.lit(lo)) & (F.col("value") <= F.lit(hi))
            keep_rows = cond if keep_rows is None else keep_rows | cond
        active = cut_lineage(active.where(keep_rows))
    return found


def exact_quantiles(df: DataFrame, measures: Sequence[str], probs: Sequence[float]) -> dict[tuple[str, float], float | None]:
    """``{(variable, p): quantile}`` with linear interpolation at (n - 1) p; None for an all-null column."""
    long = cut_lineage(df.unpivot([], list(measures), "variable", "value").where(F.col("value").isNotNull()))
    counts = {r["variable"]: r["n"] for r in long.groupBy("variable").agg(F.count(F.lit(1)).alias("n")).collect()}
    targets = []
    for m in measures:
        n = counts.get(m, 0)
        for p in probs:
            if n:
                pos = (n - 1) * p
                targets += [(m, math.floor(pos)), (m, math.ceil(pos))]
    stats = order_statistics(long, targets)
    out: dict[tuple[str, float], float | None] = {}
    for m in measures:
        n = counts.get(m, 0)
        for p in probs:
            if not n:
                out[(m, p)] = None
                continue
            pos = (n - 1) * p
            lo_v, hi_v = stats[(m, math.floor(pos))], stats[(m, math.ceil(pos))]
            frac = pos - math.floor(pos)
            out[(m, p)] = lo_v if hi_v == lo_v else lo_v + frac * (hi_v - lo_v)
    return out
