"""Near copies, repeated passages, leaks, quality, likelihood and toxicity. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quillstat.llm.context_tree import DEPTH, ContextTree, grams_of, letter_shares, nodes_of, score_texts, text_kinds
from quillstat.llm.decontamination import drop_contaminated, find_benchmark_items
from quillstat.llm.line_quality import LineRules, clean_lines, keep_clean_documents, measure
from quillstat.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from quillstat.llm.repeated_passages import remove_repeated_passages
from quillstat.llm.toxicity import score_toxicity

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "so", "ta") for b in ("n", "rim", "sta", "vo", "x", "zel", "ching")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(11)
    texts = [prose(rng, rng.randrange(3, 120)) for _ in range(60)]
    for base in range(12):
        for _ in range(6):
            w = texts[base].split()
            for _ in range(rng.randrange(4)):
                w[rng.randrange(len(w))] = "changed"
            texts.append(" ".join(w))
    texts += [None, "", " \n", "one", "one", texts[0]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "alone here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    root = {i: i for i, t in enumerate(texts)}

    def find(i):
        return i if root[i] == i else find(root[i])

    sets = [shingles(t) for t in texts]
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    got = near_duplicate_classes(docs).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["class_id"] for r in got if r["doc_id"] is not None} == {i: find(i) for i in root}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted({find(i) for i in root})
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_large_bucket_stays_one_class(spark):
    rng = random.Random(4)
    base = prose(rng, 200).split()
    texts = []
    for i in range(2500):  # more than one block
        w = list(base)
        w[rng.randrange(200)] = f"v{i}"
        texts.append((i, " ".join(w)))
    got = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [r["class_id"] for r in got.select("class_id").distinct().collect()] == [0]


def test_links_behind_many_similar_texts(spark):
    rng = random.Random(6)
    base = [f"{w}{i}" for i, w in enumerate(rng.choices(WORDS, k=200))]
    texts = []
    for i in range(800):
        w = list(base)
        for k in rng.sample(range(200), 1 if i % 100 == 0 else 3):
            w[k] = f"v{i}x{k}"
        texts.append(" ".join(w))
    sets = [shingles(t) for t in texts]
    root, links = list(range(len(texts))), Counter()
    for i, j in combinations(range(len(texts)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links.update((i, j))
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == dict(enumerate(root))
    assert {r["doc_id"]: r["n_links"] for r in got} == {i: links[i] for i in range(len(texts))}


def test_repeated_passages(spark):
    rng = random.Random(8)
    passage = "Here it begins, as told before. " + " ".join(f"Passage word{i} goes on{'.' if i % 4 == 0 else ''}" for i in range(20)) + "."
    clean = [prose(rng, 60) for _ in range(6)]
    rows = [(i, f"{t} {passage} tail {i}" if i % 2 else t) for i, t in enumerate(clean)] + [(10, None), (11, ""), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed_words", F.lit("taken"))
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert len(got) == len(rows)
    assert sum("word5 " in (r["text"] or "") for r in got.values()) == 1
    for i, text in rows:
        if passage not in (text or ""):
            assert got[i]["text"] == text and got[i]["_removed_words"] == 0
    assert sorted(r["_removed_words"] > 40 for r in got.values()) == [False] * 7 + [True] * 2
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeats_without_punctuation(spark):
    rng = random.Random(5)

    def plain(n):
        return " ".join(f"{rng.choice(WORDS)}{rng.randrange(90)}" for _ in range(n))

    passages = [plain(50) for _ in range(30)]
    texts = [f"{plain(rng.randrange(1, 40))} {p} {plain(rng.randrange(1, 40))}" for p in passages * 2] + [plain(25)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r["doc_id"]: r["removed_words"] for r in remove_repeated_passages(docs).collect()}
    for i in range(30):
        assert sorted((removed[i] >= 20, removed[i + 30] >= 20)) == [False, True]
        assert removed[i] + removed[i + 30] <= 50
    assert sorted((removed[60], removed[61])) == [0, 25]


def test_cuts_do_not_depend_on_partitions(spark):
    rng = random.Random(12)
    texts = [prose(rng, rng.randrange(21, 26)) if i % 2 else " ".join(rng.choices(WORDS, k=rng.randrange(21, 26))) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string")
    for slices_ in (1, 60):
        left = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs.repartition(slices_)).collect()}
        # one of each pair of equal texts stays whole, and nothing is left of the other
        assert all(sorted((left[i], left[i + 200])) == ["", texts[i]] for i in range(200))


def test_repeated_rows_keep_their_text(spark):
    text = ". ".join(" ".join(f"w{i}x{k}" for k in range(6)) for i in range(12))
    rows = [(1, text), (1, text), (None, text.upper()), (None, text.upper())]
    for parts in (1, 4):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        got = remove_repeated_passages(docs).collect()
        assert sorted(r["text"] for r in got) == sorted(t for _, t in rows)
        assert {r["removed_words"] for r in got} == {0}


def test_benchmark_items(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, 14 + 3 * i)) for i in range(12)] + [(20, None), (21, "two words")]
    changed = items[11][1].split()
    changed[1] = "other"
    texts = [prose(rng, 50) + " " + items[3][1].upper() + " " + prose(rng, 30), prose(rng, 40), " ".join(changed), None, "", "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in find_benchmark_items(docs, benchmark).collect()}
    assert set(got) == {(0, 3), (2, 11), (5, 21)}
    assert got[0, 3]["first_word"] == 50 and got[0, 3]["similarity"] == 1.0
    assert 0.8 <= got[2, 11]["similarity"] < 1
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()) == [1, 3, 4]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0


def test_benchmark_item_without_its_end(spark):
    rng = random.Random(10)
    item = prose(rng, 40)
    docs = [(1, " ".join(item.split()[:37])), (2, " ".join(item.split()[:20])), (3, prose(rng, 37))]
    found = find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(None, item)], "item_id long, text string")
    ).collect()
    assert [(r["doc_id"], r["item_id"], round(r["similarity"], 3)) for r in found] == [(1, None, round(33 / 36, 3))]


def test_furniture_phrases_fail_short_lines_only():
    rng = random.Random(3)
    long_line = f"{prose(rng, 150)} read more {prose(rng, 150)}"
    found = measure(pa.array([long_line, f"{prose(rng, 60)}\nRead more\nclick here now"]), LineRules())
    assert found["kept"].to_pylist() == [True, True]
    assert found["clean_text"].to_pylist()[0] == long_line
    assert "ead more" not in found["clean_text"].to_pylist()[1] and "click" not in found["clean_text"].to_pylist()[1]


def test_quality_counts_equal_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab é\n  *\t") for _ in range(rng.randrange(80))) for _ in range(2000)] + [None, "", "\n"]
    found = measure(pa.array(texts, pa.string()), LineRules())
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        twice = {k + d for k, w in enumerate(windows) if Counter(windows)[w] > 1 for d in range(5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))
        assert want == tuple(found[c][i].as_py() for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    good = "A plain sentence with quite a few ordinary words in it.\nAnother line that says something else, and ends well."
    rows = [(1, good), (2, good + "\nAll rights reserved."), (3, "| home | news | shop |\n" * 9), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in clean_lines(docs).where("kept").collect()} == {1, 2}
    assert {r["doc_id"]: r["text"].strip() for r in keep_clean_documents(docs).collect()} == {1: good, 2: good}


def test_byte_model_is_a_distribution():
    words = [b"then ", b"than ", b"other ", b"a "]
    grams = grams_of(np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words]))
    counts = {}
    for level in range(8):
        for gram in grams:
            above = 0
            for (node,) in nodes_of(np.array([gram]), level):
                row = counts.setdefault(int(node), [above, 0, 0])
                row[1 + (int(gram) >> (7 - level) & 1)] += 1
                above = int(node)
    tree = ContextTree.of(np.array([*counts]), *np.array([*counts.values()]).T)
    for context in (b"", b"th", b"nevermet"):
        before = int.from_bytes(context[-DEPTH:], "big") << 8
        every = 10.0 ** tree.log_probability(np.arange(256, dtype=np.uint64) + np.uint64(before))
        assert math.isclose(every.sum(), 1, rel_tol=1e-6)
    after_th = tree.log_probability(np.array([(int.from_bytes(b"th", "big") << 8) + x for x in b"ez"], np.uint64))
    assert after_th[0] > after_th[1] + 1


def test_text_scores(spark):
    rng = random.Random(6)
    texts = [prose(rng, 80) for _ in range(60)] + [None, "", "Unseen WORDSé"]
    docs = spark.createDataFrame([(i, t, i % 10 != 0) for i, t in enumerate(texts)], "doc_id long, text string, taught boolean")
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("taught")).collect()}
    tokens = [[*(w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")), "\n"] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i % 10 for w in t)
    n = sum(seen.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (len(seen) + 1))) for w in t)
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(t), sum(seen[w] > 0 for w in t), n)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0
    noise = spark.createDataFrame([(99, "qxj wvq zzkq pqx " * 20, False)], docs.schema)
    odd = {r["doc_id"]: r for r in score_texts(docs.union(noise), F.col("taught")).collect()}
    assert odd[99]["bits_per_byte"] > 2 * odd[10]["bits_per_byte"]
    assert score_texts(docs.limit(0), F.col("taught")).count() == 0
    parts = [{r["doc_id"]: r["score"] for r in score_texts(docs.repartition(n), F.col("taught")).collect()} for n in (1, 6)]
    assert all(math.isclose(parts[0][i], parts[1][i], rel_tol=1e-9) for i in parts[0])


def test_toxicity(spark):
    rng = random.Random(7)
    rows, marks = [], []
    for i in range(600):
        words = prose(rng, 60).split()
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["idiot", "grumbolt", "snarfwit"])  # two insults of no known language
        rows.append((i, " ".join(words)))
        marks.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "you 1d1ot!")], "doc_id long, text string")
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in score_toxicity(docs, labels, F.col("doc_id") % 5 != 0).collect()}
    held = [i for i in range(0, 600, 5)]
    assert np.mean([(got[i] >= 0.5) == (i % 4 == 0) for i in held]) > 0.95
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 602
    alone = score_toxicity(docs, labels.where("toxic = 0"), F.lit(True))
    assert alone.agg(F.max("score")).first()[0] == 0


def test_kinds_of_texts_follow_from_all_texts(spark):
    texts = ["e" * (i % 7 + 1) + "z" * (i % 5 + 1) for i in range(2400)] + ["eeez" * (i + 1) for i in range(100)]
    centres = text_kinds(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5))
    np.testing.assert_allclose(centres[0], letter_shares(pa.array(texts)).mean(axis=0), atol=1e-5)
