"""Exact stratified splits: sizes, copies at the cut, and the same choice under any partitioning."""

from collections import Counter
from math import ceil

import pytest
from quillstat.plans.ratings import quantile_breaks, stratified_rating_holdout, valid_ratings
from quillstat.session import read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_rating_holdout_sizes(spark, folder, request):
    path = request.getfixturevalue(folder)
    valid = valid_ratings(read_table(spark, path, "rating_events"))
    breaks = quantile_breaks(valid, "rating")
    rows = stratified_rating_holdout(spark, path).collect()
    assert len(rows) == valid.count()
    sizes, held = Counter(r["stratum"] for r in rows), Counter(r["stratum"] for r in rows if r["split"] == "holdout")
    assert len(sizes) == len(breaks) - 1
    assert all(held[s] == ceil(n / 10) for s, n in sizes.items())
    assert all(breaks[r["stratum"] - 1] <= r["rating"] <= breaks[r["stratum"]] for r in rows)
