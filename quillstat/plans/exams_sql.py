"""Reference SQL (DuckDB dialect) for the exam cleaning, profiles and kNN evaluation."""

_M = ["pelvic_incidence", "pelvic_tilt", "lumbar_lordosis_angle", "sacral_slope", "pelvic_radius", "degree_spondylolisthesis"]
_COLS = ", ".join(["exam_id", *_M, "class"])
_COMPLETE = " AND ".join([f"{c} IS NOT NULL" for c in [*_M, "class"]])

CLEAN_EXAMS_CTE = f"clean AS (SELECT DISTINCT {_COLS} FROM spine_exams WHERE {_COMPLETE} AND degree_spondylolisthesis < 400)"
_SPLIT = "train AS (SELECT * FROM clean WHERE exam_id % 10 <> 0), test AS (SELECT * FROM clean WHERE exam_id % 10 = 0)"

EXAM_OUTLIER_FILTER_SQL = f"SELECT {_COLS} FROM spine_exams WHERE degree_spondylolisthesis < 400"

EXAM_CLEANING_SQL = f"WITH {CLEAN_EXAMS_CTE} SELECT * FROM clean"

EXAM_CLASS_ENCODING_SQL = """
SELECT class, CAST(row_number() OVER (ORDER BY class) - 1 AS INTEGER) AS class_index, n
FROM (SELECT class, count(*) AS n FROM spine_exams WHERE class IS NOT NULL GROUP BY class)"""

CLASS_FREQUENCY_RANK_SQL = f"""WITH {CLEAN_EXAMS_CTE}, {_SPLIT}
SELECT class, n, n / sum(n) OVER () AS share, CAST(row_number() OVER (ORDER BY n DESC, class) AS INTEGER) AS rank
FROM (SELECT class, count(*) AS n FROM train GROUP BY class)"""

MAJORITY_CLASSIFIER_SQL = f"""WITH {CLEAN_EXAMS_CTE}, {_SPLIT},
mode AS (SELECT class FROM train GROUP BY class ORDER BY count(*) DESC, class LIMIT 1)
SELECT exam_id, class, (SELECT class FROM mode) AS predicted, class = (SELECT class FROM mode) AS correct FROM test"""

EXAM_LONG_FORM_SQL = " UNION ALL ".join(
    f"SELECT exam_id, class, '{m}' AS variable, {m} AS value FROM spine_exams" for m in _M
)

EXAM_STRUCTURE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT {i} AS position, '{c}' AS name, '{t}' AS data_type, count(*) AS n_rows,
       count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct,
       {'count(DISTINCT ' + c + ')' if t == 'string' else 'CAST(NULL AS BIGINT)'} AS n_levels FROM spine_exams"""
    for i, (c, t) in enumerate([("exam_id", "bigint"), *[(m, "double") for m in _M], ("class", "string")], start=1)
)

EXAM_SUMMARY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS variable, min({m}) AS min, quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median,
       avg({m}) AS mean, quantile_cont({m}, 0.75) AS q3, max({m}) AS max, count(*) - count({m}) AS n_null FROM spine_exams"""
    for m in _M
)

EXAM_BOXPLOT_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS variable, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       (SELECT min({m}) FROM spine_exams WHERE {m} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       (SELECT max({m}) FROM spine_exams WHERE {m} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       (SELECT count(*) FROM spine_exams WHERE {m} < q.q1 - 1.5 * (q.q3 - q.q1) OR {m} > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers,
       (SELECT max({m}) FROM spine_exams) AS max_value
    FROM (SELECT quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median, quantile_cont({m}, 0.75) AS q3 FROM spine_exams) q"""
    for m in _M
)


def _bin(m: str) -> str:
    return (
        f"CASE WHEN r.hi_{m} = r.lo_{m} THEN 0 "
        f"ELSE least(CAST(floor(20 * (c.{m} - r.lo_{m}) / (r.hi_{m} - r.lo_{m})) AS INTEGER), 19) END"
    )


_RANGES = "ranges AS (SELECT " + ", ".join(f"min({m}) AS lo_{m}, max({m}) AS hi_{m}" for m in _M) + " FROM clean)"

EXAM_PAIR_DENSITY_SQL = f"WITH {CLEAN_EXAMS_CTE}, {_RANGES} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS x_var, '{b}' AS y_var, {_bin(a)} AS x_bin, {_bin(b)} AS y_bin, c.class, count(*) AS n
    FROM clean c CROSS JOIN ranges r GROUP BY 3, 4, 5"""
    for i, a in enumerate(_M[:5])
    for b in _M[i + 1 : 5]
)

EXAM_PARALLEL_COORDINATES_SQL = f"WITH {CLEAN_EXAMS_CTE}, {_RANGES} " + " UNION ALL ".join(
    f"""SELECT c.exam_id, c.class, '{m}' AS variable, c.{m} AS value,
       CASE WHEN r.hi_{m} = r.lo_{m} THEN NULL ELSE (c.{m} - r.lo_{m}) / (r.hi_{m} - r.lo_{m}) END AS scaled
    FROM clean c CROSS JOIN ranges r"""
    for m in _M
)

_D2 = " + ".join(f"power(q.{m} - t.{m}, 2)" for m in _M)

# Brute-force kNN (k = 10): all training exams within the 10th smallest distance, ties kept.
_KNN = f"""
pairs AS (SELECT q.exam_id AS qid, q.class AS truth, t.class AS tclass, {_D2} AS d2 FROM test q CROSS JOIN train t),
kth AS (
  SELECT qid, d2 AS r2 FROM (SELECT qid, d2, row_number() OVER (PARTITION BY qid ORDER BY d2) AS rn FROM pairs) WHERE rn = 10),
near AS (SELECT p.* FROM pairs p JOIN kth USING (qid) WHERE p.d2 <= kth.r2),
votes AS (SELECT qid, truth, tclass, count(*) AS v FROM near GROUP BY qid, truth, tclass),
knn AS (
  SELECT qid AS exam_id, truth AS class, arg_min(tclass, struct_pack(nv := -v, c := tclass)) AS predicted, sum(v) AS n_neighbours
  FROM votes GROUP BY qid, truth)
"""

KNN_CLASSIFIER_SQL = f"WITH {CLEAN_EXAMS_CTE}, {_SPLIT}, {_KNN} SELECT exam_id, class, predicted, CAST(n_neighbours AS BIGINT) FROM knn"

CONFUSION_MATRIX_SQL = f"""WITH {CLEAN_EXAMS_CTE}, {_SPLIT}, {_KNN},
levels AS (SELECT DISTINCT class FROM clean)
SELECT p.class AS predicted, t.class AS truth,
       (SELECT count(*) FROM knn WHERE knn.predicted = p.class AND knn.class = t.class) AS n
FROM levels p CROSS JOIN levels t"""

ACCURACY_KAPPA_SQL = f"""WITH {CLEAN_EXAMS_CTE}, {_SPLIT}, {_KNN},
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE predicted = class) AS correct FROM knn),
pe AS (
  SELECT sum(coalesce(p.np, 0) * coalesce(t.nt, 0)) / (SELECT power(n, 2) FROM tot) AS pe
  FROM (SELECT predicted AS v, count(*) AS np FROM knn GROUP BY 1) p FULL JOIN (SELECT class AS v, count(*) AS nt FROM knn GROUP BY 1) t USING (v))
SELECT n, correct, correct / n AS accuracy,
       CASE WHEN pe.pe <> 1 THEN (correct / n - pe.pe) / (1 - pe.pe) END AS kappa
FROM tot CROSS JOIN pe"""

CLASS_ERROR_BREAKDOWN_SQL = f"""WITH {CLEAN_EXAMS_CTE}, {_SPLIT}, {_KNN},
levels AS (SELECT DISTINCT class FROM clean)
SELECT l.class,
       (SELECT count(*) FROM knn WHERE knn.class = l.class) AS n_true,
       (SELECT count(*) FROM knn WHERE knn.class = l.class AND knn.predicted = l.class) AS correct,
       (SELECT count(*) FROM knn WHERE knn.predicted = l.class AND knn.class <> l.class) AS false_positives,
       (SELECT count(*) FROM knn WHERE knn.class = l.class AND knn.predicted <> l.class) AS misses,
       (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE knn.predicted = l.class) / count(*) END
          FROM knn WHERE knn.class = l.class) AS recall
FROM levels l"""
