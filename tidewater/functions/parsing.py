"""Strict text-to-value conversions.

Each function maps a text Column to a typed Column and gives NULL where the
text does not follow the rule, so bad values never stop a batch job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type for money: up to 17 integer and 10 fractional digits. Times an INT, it just fits a decimal.
MONEY = "decimal(27,10)"

# Invoice time text: two-digit day and month, one- or two-digit hour.
INVOICE_TIME_FORMAT = "dd-MM-yyyy H.mm"

ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)\z"

# Observation time text of the weather service, seconds optional.
OBSERVATION_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss]"


def digits_int(text: Column) -> Column:
    """INT when the text is only digits, else NULL (also on overflow)."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def signed_int(text: Column) -> Column:
    """INT when the text is digits with an optional leading minus, else NULL."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def signed_long(text: Column) -> Column:
    """BIGINT when the text is digits with an optional leading minus, else NULL."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def is_signed_long(text: Column) -> Column:
    """True when the text is an integer that fits in BIGINT."""
    return text.rlike(r"^-?[0-9]+\z") & text.try_cast("bigint").isNotNull()


def float_or_nan(text: Column) -> Column:
    """FLOAT of numeric text; 'NaN' gives NaN, other text NULL."""
    return F.when(text.rlike(r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*\z"), text.try_cast("float"))


def invoice_time(text: Column) -> Column:
    """Parse ``dd-MM-yyyy H.mm``; other text and impossible dates give NULL."""
    return F.when(text.rlike(r"^\d\d-\d\d-\d{4} \d\d?\.\d\d\z"), F.try_to_timestamp(text, F.lit(INVOICE_TIME_FORMAT)))


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 date and time with ``Z`` or an offset, with or without a fraction; else NULL."""
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))


def plain_decimal(number: Column) -> Column:
    """The shortest decimal text of a DOUBLE, without an exponent: ``1132``, ``12.5``, ``10000000``.

    Numbers that 38 digits can't hold keep their exponent.
    """
    text = number.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(digits.try_cast("double") == number, digits).otherwise(text)


def utc_literal(moment: dt.datetime) -> Column:
    """A moment as a TIMESTAMP, whatever zone this process runs in; without a zone it is UTC."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc))


def observation_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` with optional ``:ss``, as UTC."""
    return F.try_to_timestamp(text, F.lit(OBSERVATION_TIME_FORMAT))


def exact_price(text: Column) -> Column:
    """The decimal that numeric text states; NaN and other text give NULL."""
    return F.when(float_or_nan(text).isNotNull(), F.trim(text).try_cast(MONEY))
