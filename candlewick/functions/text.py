"""Normalize ticker symbols and header names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters (U+3000 is the highest). Spark's trim removes only spaces.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
# Regex matching zero or more of the same characters.
PADDING = r"[\p{IsWhite_Space}\x1c-\x1f]*+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | text.rlike(rf"\A{PADDING}\z")


def ticker_symbol(ticker: Column | str) -> Column:
    """Normalize a manually entered ticker by trimming and uppercasing it."""
    return F.upper(strip(ticker))


def header_name(name: Column | str) -> Column:
    """Normalize a provider's header to a column name: ``" Adj Close "`` becomes ``adj_close``."""
    return F.replace(F.lower(strip(name)), F.lit(" "), F.lit("_"))


def position_of(names: Column | str, name: str) -> Column:
    """Return the 1-based index of the first ``name`` in the ``names`` array, or null if absent."""
    return F.nullifzero(F.array_position(names, name)).cast("int")
