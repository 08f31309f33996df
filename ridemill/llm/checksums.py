"""Column expressions that validate identifiers to filter out false-positive pattern matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemill.llm.spans import let

# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column, min_digits: int, max_digits: int) -> Column:
    """Check that the digit count is within the inclusive range and the Luhn checksum is valid."""

    def luhn_term(digit: Column, pos: Column) -> Column:
        return (
            F.when(pos % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def is_valid(digits: Column) -> Column:
        has_valid_length = F.length(digits).between(min_digits, max_digits)
        return F.when(
            has_valid_length, _digit_sum(F.reverse(digits), luhn_term) % 10 == 0
        ).otherwise(False)

    return let(extract_digits(value), is_valid)


def passes_mod_97(iban: Column) -> Column:
    """Check that an IBAN has valid check digits (ISO 7064), ignoring spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(....)(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def is_routing_number(value: Column) -> Column:
    """Check the checksum of a nine-digit ABA routing number (repeating weights 3, 7, 1, modulo 10)."""
    return (
        _digit_sum(value, lambda digit, pos: digit * F.lit([3, 7, 1])[pos % 3]) % 10
        == 0
    )


def has_dni_letter(value: Column) -> Column:
    """Check that an eight-digit DNI number is followed by the correct check letter."""
    remainder = F.substring(value, 1, 8).cast("int") % 23
    return F.substring(F.lit(_DNI_LETTERS), remainder + 1, 1) == F.substring(
        value, -1, 1
    )


def is_ipv4(value: Column) -> Column:
    """Check that every dot-separated octet is at most 255."""
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def is_issuable_ssn(value: Column) -> Column:
    """Check that a US Social Security number is outside the ranges that are never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, pos: term_fn(digit.cast("int"), pos)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
