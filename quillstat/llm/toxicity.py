"""Toxicity scores: gradient-boosted trees over a few dense text features, calibrated by isotonic regression.

The lexicon behind most features is a short list of English insults and the words that the labelled
training texts use almost only when they are toxic, which covers other languages too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.llm.frames import per_slice
from quillstat.llm.words import LOWER, Words, run_hashes, words_of
from quillstat.session import cut_lineage

# Insults, in lower case; a parameter of the operator.
INSULTS = (
    "bastard", "brainless", "clown", "coward", "creep", "crap", "despicable", "disgusting", "dumb", "dumbass", "failure",
    "filth", "filthy", "fool", "freak", "garbage", "hate", "idiot", "idiotic", "idiots", "ignorant", "imbecile",
    "jerk", "kill", "liar", "loser", "losers", "moron", "moronic", "morons", "parasite", "pathetic", "pig", "repulsive",
    "rubbish", "scum", "scumbag", "shut", "stupid", "sucks", "trash", "ugly", "useless", "vermin", "worthless", "wretch",
)
YOU = ("you", "your", "yours", "youre", "yourself", "u", "ur")
NEAR_WORDS = 5
# A learned word occurs in this share of toxic texts, and this many times as often as in others.
MIN_SHARE, MIN_ODDS = 0.01, 10

# Characters that stand for letters in disguised words.
DISGUISE = LOWER.copy()
for _from, _to in zip("0134578@$!", "oleastbasi", strict=True):
    DISGUISE[ord(_from)] = ord(_to)
IS_LETTER = np.isin(np.arange(256), np.r_[ord("a") : ord("z") + 1, 0x80:0x100])

FEATURES = (
    "log_words", "insults", "insult_density", "disguised", "disguised_density", "near_you", "you_density",
    "capitals", "exclamations", "punctuation", "mixed_words",
)


def _letters(words: Words, table: np.ndarray, squeeze: bool) -> np.ndarray:
    """A hash of the letters of every word under ``table``; ``squeeze`` drops repeated letters."""
    data = table[words.data]
    keep = IS_LETTER[data]
    if squeeze:
        keep[1:] &= data[1:] != data[:-1]
        keep[words.starts] = IS_LETTER[data[words.starts]]
    at = np.r_[0, np.cumsum(keep)]
    return run_hashes(data[keep], at[words.starts], at[words.ends])


def _forms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word as written and with disguises undone."""
    return _letters(words, LOWER, squeeze=False), _letters(words, DISGUISE, squeeze=True)


def lexicon_of(terms: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Both forms of the given words."""
    return _forms(words_of(pa.array([" ".join(terms)], pa.string())))


def _word_use(batch: pa.RecordBatch) -> pa.RecordBatch:
    """(text, label) to (word, form, toxic, other): in how many texts of each kind a word occurs."""
    words = words_of(batch.column("text"))
    plain, form = _forms(words)
    long = (words.ends - words.starts) > 2
    pairs = np.unique(np.stack([plain[long], form[long], words.owner[long].astype(np.uint64)], 1), axis=0)
    toxic = batch.column("label").to_numpy()[pairs[:, 2].astype(np.int64)] > 0
    starts = np.flatnonzero(np.r_[True, (pairs[1:, 0] != pairs[:-1, 0]) | (pairs[1:, 1] != pairs[:-1, 1])][: len(pairs)])
    counts = [np.add.reduceat(x.astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64) for x in (toxic, ~toxic)]
    word, form = (np.ascontiguousarray(pairs[starts, k]).view(np.int64) for k in (0, 1))
    return pa.record_batch({"word": word, "form": form, "toxic": counts[0], "other": counts[1]})


def learned_lexicon(told: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words that at least one in a hundred toxic texts (text, label) use, and hardly any other text.

    Their number is at most a hundred times the words of a text, whatever the size of ``told``.
    """
    n = told.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, other = float(n[0] or 0), float(n[1] or 0)
    use = told.mapInArrow(per_slice(_word_use, "text"), "word long, form long, toxic long, other long")
    found = (
        use.groupBy("word", "form")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= max(5, MIN_SHARE * toxic)) & (F.col("toxic") * other > MIN_ODDS * toxic * (F.col("other") + 0.5)))
        .select("word", "form")
        .toArrow()
    )
    return found["word"].to_numpy().view(np.uint64), found["form"].to_numpy().view(np.uint64)


def features_of(texts: pa.Array, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of FEATURES for every text."""
    words = words_of(texts)
    n, owner, data = words.n_texts, words.owner, words.data
    plain, form = _forms(words)
    insult = np.isin(plain, lexicon[0])
    disguised = np.isin(form, lexicon[1]) & ~insult
    you = np.isin(plain, lexicon_of(YOU)[0])

    near = np.r_[0, np.cumsum(you)]
    at = np.flatnonzero(insult | disguised)
    low, high = np.maximum(at - NEAR_WORDS, words.first[owner[at]]), np.minimum(at + NEAR_WORDS + 1, words.first[owner[at] + 1])
    addressed = near[high] > near[low]

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=flags, minlength=n)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][words.text_starts]) / np.maximum(np.diff(words.text_starts) - 1, 1)

    letters = np.r_[0, np.cumsum(IS_LETTER[LOWER[data]])]
    n_letters = letters[words.ends] - letters[words.starts]
    inner = words.ends - words.starts - 1  # a last sign is ordinary punctuation
    mixed = (n_letters > 0) & (n_letters < inner)
    total = np.maximum(words.counts, 1)
    ascii_sign = (data > 32) & (data < 127) & ~IS_LETTER[LOWER[data]] & ~((data >= 48) & (data < 58))
    return np.stack(
        [
            np.log1p(words.counts),
            per_text(insult),
            1000 * per_text(insult) / total,
            per_text(disguised),
            1000 * per_text(disguised) / total,
            np.bincount(owner[at], weights=addressed, minlength=n),
            per_text(you) / total,
            share((data >= ord("A")) & (data <= ord("Z"))),
            share(data == ord("!")),
            share(ascii_sign),
            per_text(mixed) / total,
        ],
        axis=1,
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_training_rows: int = 50_000,
    insults: tuple[str, ...] = INSULTS,
) -> DataFrame:
    """(id, score) for every row: the calibrated probability that the text is toxic.

    ``labels`` holds the id and a 0/1 label; only rows of ``docs`` for which ``training`` is true are learned from,
    at most about ``max_training_rows`` of them, chosen by a hash of the id. A quarter of these calibrates the trees.
    Null and empty texts have zero features and get a score like any other. Without labels of both kinds the score is the
    share of toxic labels, or 0. Null labels are ignored; repeated labels count each.
    """

    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), training.alias("training"))
    told = labels.where(F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"), F.xxhash64(id_column).alias("hash")
    )
    n = told.count()
    if n > max_training_rows:
        told = told.where(F.pmod(F.col("hash"), F.lit(1_000_003)) < int(1_000_003 * max_training_rows / n))
    told = F.broadcast(cut_lineage(told))  # max_training_rows bounds it
    learned = learned_lexicon(narrow.where("training").join(told, "id").select("text", "label"))
    lexicon = tuple(np.unique(np.concatenate(x)) for x in zip(lexicon_of(insults), learned, strict=True))

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = features_of(batch.column("text"), lexicon)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("training"), lists], ["id", "training", "features"])

    schema = narrow.select("id", "training", F.array(F.lit(0.0)).alias("features")).schema
    described = cut_lineage(narrow.mapInArrow(per_slice(describe, "text"), schema))
    described = described.withColumn("features", array_to_vector("features"))
    known = cut_lineage(described.where("training").join(told, "id").select("features", "label", "hash"))
    rate = known.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if rate[0] is None or rate[1] == rate[2]:
        return described.select(F.col("id").alias(id_column), F.lit(float(rate[0] or 0.0)).alias("score"))

    part = F.pmod(F.shiftright("hash", 20), F.lit(4))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=7).fit(known.where(part > 0))

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

    held = raw(known.where(part == 0)).select("raw", "label")
    if held.agg(F.countDistinct("label")).first()[0] < 2:  # too few rows to set a part aside
        held = raw(known).select("raw", "label")
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held)
    return curve.transform(raw(described)).select(F.col("id").alias(id_column), "score")
