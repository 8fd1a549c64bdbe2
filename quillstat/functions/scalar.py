"""Scalar column expressions: rating validity, title years and UTC calendar parts.

All are JVM-side expressions, so they stay inside whole-stage code
generation and push through projections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ratings a user can give: half stars from 0.5 to 5.0.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# A release year is four ASCII digits directly inside parentheses; the first
# such group in a title wins ("2001 Nights (1968)" is from 1968).
TITLE_YEAR_PATTERN = r"\(([0-9]{4})\)"

SECONDS_PER_DAY = 86_400


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating: Column | str) -> Column:
    """True for one of the half-star ratings, false for nulls and any other value."""
    r = col_of(rating)
    return F.coalesce(r.isin(VALID_RATINGS), F.lit(False))


def valid_rating_filter(rating: Column | str) -> Column:
    """Filter form of ``is_valid_rating``: a plain IN list, which Parquet scans can use.

    In a WHERE clause a null rating already fails the IN test, so no
    null handling is needed and the predicate reaches the file reader.
    """
    return col_of(rating).isin(VALID_RATINGS)


def release_year(title: Column | str) -> Column:
    """First parenthesised four-digit year in a title as an int, null when absent."""
    digits = F.regexp_extract(col_of(title), TITLE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def utc_date(epoch_seconds: Column | str) -> Column:
    """Calendar date of epoch seconds in UTC, whatever the session time zone."""
    days = F.floor(col_of(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_year(epoch_seconds: Column | str) -> Column:
    """Calendar year of epoch seconds in UTC; midnight on 1 January starts the year."""
    return F.year(utc_date(epoch_seconds))


def later_by(later: Column | str, earlier_epoch_seconds: Column | str, seconds: int) -> Column:
    """True where a timestamp lies more than ``seconds`` after epoch seconds, to the microsecond."""
    return F.unix_micros(col_of(later)) - col_of(earlier_epoch_seconds) * F.lit(1_000_000) > F.lit(seconds * 1_000_000)


def seconds_between(later: Column | str, earlier_epoch_seconds: Column | str) -> Column:
    """Whole seconds from epoch seconds to a timestamp, rounded down."""
    micros = F.unix_micros(col_of(later)) - col_of(earlier_epoch_seconds) * F.lit(1_000_000)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
