"""Lenient parsers for feed text. Malformed values become null instead of failing the job.

Values are validated with regexes because Spark's casts accept input that is invalid in a feed, such
as non-ASCII digits or a year without a day. The common, well-formed case is checked first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.functions.text import PADDING, strip
from candlewick.schemas import DATE, MEASURE, TIMESTAMP

_PLAIN_NUMBER = r"\A[0-9.]++\z"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"\A{PADDING}{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?{PADDING}\z"
# Spark's cast rejects zero with a large exponent, and would expand every digit of an extremely
# small number before rounding it to zero.
_SCALED_ZERO = r"[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++"
_UNDERFLOW = rf"{_MANTISSA}[eE]-0*+\d{{5,}}"
_ZERO = rf"\A{PADDING}(?:{_SCALED_ZERO}|{_UNDERFLOW}){PADDING}\z"

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = (
    rf"\A{PADDING}({_ISO_DATE}[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)"
    rf" ?(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?{PADDING}\z"
)


def parse_measure(text: Column) -> Column:
    """Parse decimal or scientific notation as a measure, rounded half up to 8 decimal places.

    Return null for NaN, infinity, thousands separators and values that overflow the type.
    """
    number = (
        F.when(text.rlike(_PLAIN_NUMBER), text)
        .when(text.rlike(_ZERO), "0")
        .when(text.rlike(_NUMBER), strip(text))
    )
    return number.try_cast(MEASURE)


def parse_date(text: Column) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date in ``text``, ignoring any trailing time or offset."""
    trimmed = F.when(text.rlike(rf"\A{_ISO_DATE}"), text).when(
        text.rlike(rf"\A{PADDING}{_ISO_DATE}"), strip(text)
    )
    return F.substring(trimmed, 1, len("yyyy-MM-dd")).try_cast(DATE)


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO timestamp, converting it to UTC if it has an offset."""
    local_time = F.nullif(F.regexp_extract(text, _ISO_TIME, 1), F.lit(""))
    offset = F.translate(F.regexp_extract(text, _ISO_TIME, 2), "Z:", "")
    hhmm = F.when(text.endswith("+00:00"), 0).otherwise(
        F.rpad(offset, 5, "0").cast("int")
    )
    utc_offset = F.make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
    return local_time.try_cast(TIMESTAMP) - utc_offset
