"""Tolerant and strict parsers for typed feed fields.

Each parser first checks the text's shape with a regular expression and only
then converts, so an odd value gives NULL (tolerant) or a reject (strict) and
never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MDY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
YMD_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DECIMAL_WITH_EXPONENT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
               r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")

HAS_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
MINUTES_ONLY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(Z|[+-]|$)"

# Text spellings of a yes/no flag, compared lower-cased and trimmed.
TRUE_WORDS = ("1", "t", "true", "y", "yes")
FALSE_WORDS = ("0", "f", "false", "n", "no")


def mdy_date(text: Column) -> Column:
    """month/day/year with one- or two-digit month and day; else NULL."""
    return F.when(text.rlike(MDY_DATE), F.try_to_date(text, "M/d/yyyy"))


def ymd_date(text: Column) -> Column:
    """year-month-day with one- or two-digit month and day; else NULL."""
    return F.when(text.rlike(YMD_DATE), F.try_to_date(text, "yyyy-M-d"))


def whole_amount(text: Column) -> Column:
    """A plain decimal amount rounded half away from zero to cents, then to a
    whole number (1.495 gives 2); NULL when unreadable."""
    t = F.trim(text)
    cents = t.try_cast("decimal(38,2)")
    return F.when(t.rlike(PLAIN_DECIMAL), cents.cast("decimal(38,0)"))


def whole_number(text: Column) -> Column:
    """Decimal text with optional fraction or exponent, rounded half away from
    zero to a whole number; NULL when unreadable."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_WITH_EXPONENT), t.try_cast("decimal(38,0)"))


def flag(text: Column) -> Column:
    """True/false from the usual spellings, ignoring case and surrounding
    spaces; NULL for anything else."""
    t = F.lower(F.trim(text))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def instant(text: Column) -> Column:
    """ISO date, 'T' or space, hh:mm[:ss[.fff]], optional Z or offset, as an
    instant (UTC when no zone is given); else NULL."""
    # Spark's parser wants seconds when a zone follows, so add ":00" first.
    with_seconds = F.regexp_replace(text, MINUTES_ONLY, "$1:00$2")
    zoned = F.when(text.rlike(HAS_ZONE), with_seconds).otherwise(F.concat(with_seconds, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(zoned))
