"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and are pushed into scans where Spark can do so; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid start-of-race clock time: two-digit hour 00-23, minute 00-59, second 00-59.
CLOCK_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# A lap or session time as minutes:seconds.millis, such as 1:23.456.
LAP_TIME_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})\z"

# The text placeholder the feeds use for a missing value.
PLACEHOLDER = "\\N"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lineage(data_source: str, ingested_at=None) -> list[Column]:
    """``data_source`` and ``ingestion_date`` columns; ``file_date`` comes from the rows."""
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return [F.lit(data_source).alias("data_source"), stamp.alias("ingestion_date")]


def audit_timestamp(at=None) -> Column:
    """The write time of a presentation row; callers may pin it for repeatable output."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def full_name(forename: str | Column, surname: str | Column) -> Column:
    """Forename, one space, surname; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(col_or(forename), F.lit(" "), col_or(surname))


def is_clock_time(c: str | Column) -> Column:
    return col_or(c).rlike(CLOCK_TIME_PATTERN)


def race_start(date: str | Column, time: str | Column) -> Column:
    """Date and clock time read as ``yyyy-MM-dd HH:mm:ss``; NULL for a missing or unreadable time."""
    # An explicit UTC offset makes the instant independent of the session time zone.
    text = F.concat(col_or(date).cast("string"), F.lit(" "), col_or(time), F.lit(" +00:00"))
    return F.when(is_clock_time(time), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss XXX")))


def lap_time_ms(c: str | Column) -> Column:
    """``M:SS.mmm`` text as milliseconds (bigint); NULL when the text does not read."""
    c = col_or(c)
    minutes = F.regexp_extract(c, LAP_TIME_PATTERN, 1)
    seconds = F.regexp_extract(c, LAP_TIME_PATTERN, 2).cast("bigint")
    millis = F.regexp_extract(c, LAP_TIME_PATTERN, 3).cast("bigint")
    value = F.try_add(F.try_multiply(minutes.try_cast("bigint"), F.lit(60000)), seconds * 1000 + millis)
    return F.when(c.rlike(LAP_TIME_PATTERN), value)


def position_score(position: str | Column, cutoff: int = 10) -> Column:
    """First place scores ``cutoff``, the last scored place 1: ``cutoff + 1 - position``."""
    return (F.lit(cutoff + 1) - col_or(position)).cast("int")


def mean_half_up(total: str | Column, count: str | Column, digits: int = 2) -> Column:
    """Mean of non-negative integers rounded half up, computed exactly in integer arithmetic.

    ``floor((2 * 10^d * total + count) / (2 * count)) / 10^d`` never suffers from binary
    fractions, so 7.125 gives 7.13 and 1.255 gives 1.26.
    """
    scale = 10 ** digits
    total, count = col_or(total).cast("bigint"), col_or(count).cast("bigint")
    scaled = F.floor((total * (2 * scale) + count) / (count * 2))
    return F.when(count > 0, scaled.cast("double") / scale)


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """Unrounded mean as one correctly rounded division, so equal fractions compare equal."""
    return col_or(total).cast("double") / col_or(count).cast("double")


def all_null(columns: list[str]) -> Column:
    """True when every listed column is NULL: a malformed feed line."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNull()
    return cond


def count_distinct_with_null(c: str | Column) -> Column:
    """Distinct values where NULL counts as one value of its own; 0 over no rows."""
    c = col_or(c)
    return F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))
