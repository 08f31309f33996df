"""Identifiers and labels derived from trip columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemill.functions import ColumnOrName, as_column
from ridemill.functions.text import parse_lenient_integer

# Labels for the payment codes in the trip files, and the fallback label for any other value.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
UNLISTED_PAYMENT_TYPE = "EMPTY"
CARD, CASH = 1, 2

# Placeholder for nulls in a surrogate key. Existing trip ids depend on this exact string.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Build a stable key: the MD5 hex digest of the columns, cast to string and hyphen-joined."""
    null_placeholder = F.lit(NULL_KEY_PLACEHOLDER)
    key_parts = [
        F.coalesce(as_column(col).cast("string"), null_placeholder) for col in columns
    ]
    return F.md5(F.concat_ws("-", *key_parts))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, it encodes null positions."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def decode(code: ColumnOrName, labels: Mapping[int, str], default: str) -> Column:
    """Map a code to its label, or to ``default`` if the code is null or unmapped."""
    code = as_column(code)
    cases = (F.when(code == key, label) for key, label in labels.items())
    return F.coalesce(*cases, F.lit(default))


def payment_description(payment_type: ColumnOrName) -> Column:
    """Map a payment code to its label."""
    return decode(payment_type, PAYMENT_TYPES, UNLISTED_PAYMENT_TYPE)


def shared_ride_label(flag: ColumnOrName) -> Column:
    """Return ``Shared`` if the flag is a number that rounds to 1, otherwise ``Non-Shared``."""
    return F.when(parse_lenient_integer(flag) == 1, "Shared").otherwise("Non-Shared")


def normalize_base(base: ColumnOrName) -> Column:
    """Trim and uppercase a base number."""
    return F.upper(F.trim(base))


def short_base_id(base: ColumnOrName) -> Column:
    """Format a base number as hex, prefixed with ``s/`` if divisible by seven, otherwise ``e/``.

    ``B00014`` becomes ``s/00e``. Returns null unless 1 to 18 digits follow the first character.
    """
    digits = F.regexp_extract(base, r"(?s)\A. *+([0-9]{1,18}) *+\z", 1)
    number = F.nullif(digits, F.lit("")).cast("bigint")
    prefix = F.when(number % 7 == 0, "s/").when(number.isNotNull(), "e/")
    hex_digits = F.lower(F.hex(number))
    return F.concat(prefix, F.repeat(F.lit("0"), 3 - F.length(hex_digits)), hex_digits)
