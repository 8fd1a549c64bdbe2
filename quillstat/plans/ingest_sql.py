"""Reference SQL (DuckDB dialect) for the ingest jobs' typed tables."""

_INT = "'[+-]?[0-9]+'"
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"
_NUM = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

RATINGS_TEXT_INGEST_SQL = f"""
WITH t AS (SELECT regexp_replace(regexp_replace(line, '\\r$', ''), '^[ \\t]+|[ \\t]+$', '', 'g') AS x FROM rating_lines),
p AS (SELECT string_split(x, '::') AS f FROM t WHERE x <> '')
SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS DOUBLE) AS rating, CAST(f[4] AS BIGINT) AS ts
FROM p
WHERE len(f) = 4 AND regexp_full_match(f[1], {_INT}) AND regexp_full_match(f[2], {_INT})
  AND regexp_full_match(f[4], {_INT}) AND regexp_full_match(f[3], {_DEC})
  AND CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5"""

CATALOG_TEXT_INGEST_SQL = f"""
WITH t AS (SELECT string_split(regexp_replace(line, '\\r$', ''), '::') AS f FROM film_lines),
p AS (
  SELECT regexp_replace(f[1], '^[ \\t]+|[ \\t]+$', '', 'g') AS id,
         coalesce(f[2], '') AS title,
         CASE WHEN len(f) >= 3 THEN array_to_string(f[3:], '::') ELSE '' END AS genres
  FROM t)
SELECT CASE WHEN regexp_full_match(id, {_INT}) THEN CAST(id AS BIGINT) END AS movie_id, title, genres FROM p"""

_EXAM_FIELDS = ["pelvic_incidence", "pelvic_tilt", "lumbar_lordosis_angle", "sacral_slope", "pelvic_radius", "degree_spondylolisthesis"]


def _exam_value(i: int) -> str:
    raw = f"regexp_replace(f[{i + 1}], '^\"(.*)\"$', '\\1')"
    return f"CASE WHEN {raw} IS NULL OR {raw} IN ('', 'NA') OR NOT regexp_full_match({raw}, {_NUM}) THEN NULL ELSE CAST({raw} AS DOUBLE) END"


EXAM_CSV_INGEST_SQL = (
    "WITH t AS (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM exam_lines "
    "WHERE regexp_replace(line, '\\r$', '') <> '" + ",".join(_EXAM_FIELDS + ["class"]) + "') SELECT "
    + ", ".join(f"{_exam_value(i)} AS {name}" for i, name in enumerate(_EXAM_FIELDS))
    + ", CASE WHEN regexp_replace(f[7], '^\"(.*)\"$', '\\1') IN ('', 'NA') THEN NULL ELSE regexp_replace(f[7], '^\"(.*)\"$', '\\1') END AS class"
    + " FROM t"
)
