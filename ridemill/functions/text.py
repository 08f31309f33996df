"""Parse raw text into fields and typed values. Malformed values yield null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ridemill.functions import ColumnOrName, as_column
from ridemill.functions.amounts import round_to_bigint
from ridemill.schemas import BIGINT, DOUBLE, TEXT, TIME

DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"

# Required format for each type. Spark's casts alone also accept padding, "5d" or a bare year.
_TYPE_PATTERNS = {
    BIGINT: r"\A[+-]?[0-9]++\z",
    DOUBLE: DECIMAL_NUMBER,
    TIME: r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def parse_strict(text: ColumnOrName, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null unless it exactly matches the type's format."""
    text = as_column(text)
    if data_type == TEXT:
        return text
    return F.when(
        text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type.simpleString())
    )


def parse_lenient_integer(text: ColumnOrName) -> Column:
    """Round an optionally space-padded decimal string to an integer, or return null if invalid."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_TYPE_PATTERNS[DOUBLE]), round_to_bigint(trimmed))


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of unquoted, untrimmed fields.

    Unlike ``from_csv``, this preserves the line's field count. Most lines contain no quotes and
    use a plain split as a fast path.
    """
    line = as_column(line)
    field_pattern = F.lit(rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)")
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), field_pattern)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def field_at(fields: ColumnOrName, index: int | Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of bounds."""
    return F.nullif(F.get(fields, index), F.lit(""))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.rlike(rf"\A{_QUOTED_FIELD}\z")
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
