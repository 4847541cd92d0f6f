"""Parse CSV text stored in a column.

``from_csv`` maps fields by position to a single schema. Each handoff file has its own header, so
records are split into arrays here and mapped by column name downstream.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
# A record cannot start at a line break, the end of input, or the file's byte order mark.
_RECORD = rf"(?![\r\n]|\z|\A\ufeff){_FIELD}(?:,{_FIELD})*+"


def csv_records(content: Column) -> Column:
    """Split file content into non-empty records, preserving line breaks inside quoted fields."""
    needs_regex = (
        content.contains('"') | content.contains("\r") | content.startswith("\ufeff")
    )
    lines = F.array_remove(F.split(content, "\n"), "")
    return F.when(
        needs_regex, F.regexp_extract_all(content, F.lit(_RECORD), 0)
    ).otherwise(lines)


def csv_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends in an unterminated quoted field."""
    return line.contains('"') & line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z')


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, f'^"({_QUOTED_CONTENT})"?', "$1")
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
