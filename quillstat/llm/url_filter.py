"""URL filter: rules for hosts and paths, and a character language model for all other URLs.

URLs decided by a rule train two variable-order Markov models, one for accepted and one for blocked URLs. Any
other URL is accepted if its log-likelihood ratio, divided by its length, reaches a threshold
calibrated on held-out URLs. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Letters without case, one sign for all digits, common URL signs, "*" for the rest, "^" and "$" for start and end.
ALPHABET = string.ascii_lowercase + "0./-_?=&#:%+~*^$"
ORDER = 3  # characters of context; a model has at most len(ALPHABET) ** (ORDER + 1) windows, under 3.2 million
SMOOTHING = 1.0
HELD_OUT = 5  # one in so many rule-decided URLs calibrates the threshold
BINS = 50  # threshold steps for each unit of the score


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    return (
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1),
    )


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest ``host/path`` rule that fits: same host or a subdomain, and the path starts alike."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _windows(url: Column) -> Column:
    """Every character of a URL with the ORDER characters before it."""
    text = F.regexp_replace(F.regexp_replace(F.lower(url), "[0-9]", "0"), r"[^a-z0./\-_?=&#:%+~]", "*")
    text = F.concat(F.lit("^" * ORDER), text, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(text) - ORDER), lambda i: F.substring(text, i, F.lit(ORDER + 1)))


def _ratios(training: DataFrame, windows: DataFrame) -> DataFrame:
    """(window, ratio): log of accepted over blocked probability of each window's last character."""
    counted = training.groupBy("window").agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    # shorter contexts are sums over longer ones; a gram of k + 1 characters predicts its last from k
    orders = F.explode(F.sequence(F.lit(0), F.lit(ORDER)))
    grams = (
        counted.select("good", "bad", "window", orders.alias("k"))
        .groupBy(F.expr("right(window, k + 1)").alias("gram"))
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    contexts = grams.groupBy(
        F.length("gram").alias("size"), F.expr("left(gram, length(gram) - 1)").alias("context")
    ).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    asked = windows.select("window", orders.alias("k")).select(
        "window", "k", F.expr("right(window, k + 1)").alias("gram"), (F.col("k") + 1).alias("size")
    )
    asked = asked.withColumn("context", F.expr("left(gram, k)"))
    levels = (
        asked.join(grams, "gram", "left")
        .join(contexts, ["size", "context"], "left")
        .fillna(0)
        .groupBy("window")
        .agg(F.array_sort(F.collect_list(F.struct("k", "good", "all_good", "bad", "all_bad"))).alias("levels"))
    )

    def probability(n: str, total: str) -> Column:
        """Each longer context moves the estimate of the shorter one towards its own counts."""
        return F.aggregate(
            "levels",
            F.lit(1 / len(ALPHABET)),
            lambda p, level: (level[n] + SMOOTHING * p) / (level[total] + SMOOTHING),
        )

    return levels.select("window", F.log(probability("good", "all_good") / probability("bad", "all_bad")).alias("ratio"))


def judge_urls(pages: DataFrame, accept: Sequence[str], block: Sequence[str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) for every row.

    The longest rule that fits decides; otherwise ``score``, the mean log-likelihood ratio for each
    character, must reach the threshold with the best balanced accuracy on held-out URLs. Null and empty URLs
    without a rule are blocked and score 0. If the rules decide no URL, all others score 0 and are accepted. Repeated rows
    are judged alike.
    """
    host, path = host_and_path(F.col(url_column))
    judged = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), path.alias("path")
    ).withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*accept, *block]))
    accepted = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*accept))
    # equal URLs are scored once
    urls = judged.where("url <> ''").groupBy("url").agg(F.first(accepted).alias("accepted"))
    urls = urls.withColumn("held_out", F.crc32(F.col("url").cast("binary")) % HELD_OUT == 0)
    parts = urls.select("url", "accepted", "held_out", F.explode(_windows(F.col("url"))).alias("window"))
    ratios = _ratios(parts.where("accepted IS NOT NULL AND NOT held_out"), parts.select("window").distinct())
    # the alphabet bounds the number of windows
    scored = parts.join(F.broadcast(ratios), "window").groupBy("url").agg(
        F.avg("ratio").alias("score"), F.first("accepted").alias("accepted"), F.first("held_out").alias("held_out")
    )
    bins = (
        scored.where("held_out AND accepted IS NOT NULL")
        .groupBy(F.floor(F.col("score") * BINS).alias("bin"))
        .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
        .orderBy("bin")
        .collect()
    )
    limit = calibrated_threshold([(r["bin"], r["good"], r["bad"]) for r in bins]) / BINS
    score = F.coalesce("score", F.lit(0.0))
    by_model = F.when(F.coalesce(F.col("url"), F.lit("")) == "", BLOCK).when(score >= limit, ALLOW).otherwise(BLOCK)
    by_rule = F.when(F.col("rule").isin(*accept), ALLOW).when(F.col("rule").isNotNull(), BLOCK)
    return judged.join(scored.select("url", "score"), "url", "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"), score.alias("score")
    )


def calibrated_threshold(bins: list[tuple[int, int, int]]) -> int:
    """The lowest bin to accept, from (bin, accepted, blocked) counts in order; 0 without both kinds.

    Between two bins every threshold does the same; the one closest to 0 is taken.
    """
    good, bad = sum(b[1] for b in bins), sum(b[2] for b in bins)
    if not good or not bad:
        return 0
    best, out, below_good, below_bad, last = -1.0, 0, 0, 0, bins[0][0] - 1
    for bin_, n_good, n_bad in [*bins, (bins[-1][0] + 1, 0, 0)]:
        value = (good - below_good) / good + below_bad / bad
        nearest = min(max(0, last + 1), bin_)
        if (value, -abs(nearest)) > (best, -abs(out)):
            best, out = value, nearest
        below_good, below_bad, last = below_good + n_good, below_bad + n_bad, bin_
    return out
