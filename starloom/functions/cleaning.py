"""Column expressions that clean raw feed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in review date for a record without a review time.
MISSING_REVIEW_DATE = dt.date(1990, 1, 1)
# Open end of a current band version.
OPEN_END_DATE = dt.date(2045, 12, 31)
# Label given to a category that is blank after trimming.
BLANK_CATEGORY_LABEL = "UNCATEGORIZED"

SECONDS_PER_DAY = 86400
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_text(c, n: int) -> Column:
    """First ``n`` characters (Unicode code points); NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def trim_spaces(c) -> Column:
    """Strip leading and trailing spaces only (not tabs or other blanks)."""
    return F.trim(_col(c))


def top_category(c) -> Column:
    """First element of the first category path.

    NULL when the array, its first path or that element is NULL or missing.
    ``get`` returns NULL out of bounds, unlike ``[]`` under ANSI mode.
    """
    return F.get(F.get(_col(c), 0), 0)


def epoch_day(seconds) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return epoch_day(F.unix_seconds(_col(ts)))


def epoch_to_date(seconds, default: dt.date = MISSING_REVIEW_DATE) -> Column:
    """Review date from epoch seconds; a missing time becomes ``default``."""
    return F.coalesce(epoch_day(seconds), F.lit(default))


def day_at(date_col, hour: int) -> Column:
    """Timestamp of ``date_col`` at ``hour``:00:00 UTC."""
    secs = F.unix_date(_col(date_col)).cast("long") * SECONDS_PER_DAY + hour * 3600
    return F.timestamp_seconds(secs)


def run_timestamp(load_date) -> Column:
    """A daily load run is stamped at 23:00:00 UTC of its load date."""
    return day_at(load_date, 23)


def rating_rounded(c) -> Column:
    """Star rating rounded to an integer, exact halves to the even neighbour."""
    return F.bround(_col(c), 0)


def rating_fits(c) -> Column:
    """True unless the rounded rating lies outside the smallint range (NaN does)."""
    r = rating_rounded(c)
    return _col(c).isNull() | ((r >= F.lit(SMALLINT_MIN)) & (r <= F.lit(SMALLINT_MAX)) & ~F.isnan(r))


def conform_rating(c) -> Column:
    """Rounded rating as smallint; only call on rows where ``rating_fits`` holds."""
    return rating_rounded(c).cast("smallint")


def conform_price(c) -> Column:
    """Price in cents as decimal(9,2), halves away from zero; NULL when it does not fit."""
    return F.try_cast(_col(c), "decimal(9,2)") if hasattr(F, "try_cast") else _col(c).try_cast("decimal(9,2)")


def label_blank(c, label: str = BLANK_CATEGORY_LABEL) -> Column:
    """A value empty after trimming spaces becomes ``label``; others are kept byte-for-byte."""
    c = _col(c)
    return F.when(F.trim(c) == F.lit(""), F.lit(label)).otherwise(c)


def unmatched_flag(key) -> Column:
    """'Y' when a lookup found nothing, else 'N'."""
    return F.when(_col(key).isNull(), F.lit("Y")).otherwise(F.lit("N"))


def default_zero(c, type_name: str) -> Column:
    """Replace NULL with a zero of the column's own type (no silent widening)."""
    return F.coalesce(_col(c), F.lit(0).cast(type_name))


def name_rank_key(c) -> Column:
    """Sort key that ranks NULL above every name, then names in byte order."""
    c = _col(c)
    return F.struct(c.isNull().alias("is_null"), c.alias("name"))


def utc_timestamp(moment: dt.datetime) -> Column:
    """Literal timestamp for a naive datetime read as UTC, whatever the session zone."""
    return F.timestamp_seconds(F.lit(calendar.timegm(moment.timetuple())))
