"""Detect direct identifiers (PII): email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossline.llm.text_columns import find_matches, let

# Lookup table for the Luhn checksum: index d holds the digit sum of 2 * d.
_LUHN_DOUBLED_DIGITS = "0246813579"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = F.substring(reversed_digits, position, 1).cast("int")
            doubled = F.substring(F.lit(_LUHN_DOUBLED_DIGITS), digit + 1, 1).cast("int")
            return acc + F.when(position % 2 == 0, doubled).otherwise(digit)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(reversed_digits)), F.lit(0), add_digit
        )
        return F.length(reversed_digits).between(16, 19) & (checksum % 10 == 0)

    return let(F.reverse(_extract_digits(value)), passes_luhn)


class _IdentifierSpec(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]
    normal_form: Callable[[Column], Column]


# Pattern, validator and normaliser for each identifier kind. Possessive quantifiers and lookbehinds do not
# change what matches; they keep matching linear and avoid stack overflows on long alphanumeric runs.
_IDENTIFIER_SPECS = {
    "email": _IdentifierSpec(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        F.lower,
    ),
    "ip": _IdentifierSpec(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        lambda value: value,
    ),
    "card": _IdentifierSpec(
        r"[0-9](?:[\x20-]?[0-9]){15,}+", _is_card_number, _extract_digits
    ),
    "phone": _IdentifierSpec(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        _extract_digits,
    ),
}
_PREFILTER_PATTERN = "[0-9@]"

IDENTIFIER_KINDS = tuple(_IDENTIFIER_SPECS)


def find_identifiers(text: Column) -> Column:
    """Return an array of ``start, end, kind, entity`` structs, one per identifier, sorted by start offset.

    Each kind is scanned independently for leftmost, non-overlapping matches, so different kinds can
    overlap. Matches that fail validation are dropped and not retried: IP octets must be at most 255, card
    numbers must have 16 to 19 digits and pass the Luhn check, and phone numbers must have 8 to 15 digits.
    ``entity`` hashes the normalised identifier, so it is the same across formatting variants. Null text
    yields an empty array.
    """

    def find_by_kind(kind: str, spec: _IdentifierSpec) -> Column:
        return F.transform(
            F.filter(
                find_matches(text, spec.pattern),
                lambda match: spec.is_valid(match["value"]),
            ),
            lambda match: F.struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                F.lit(kind).alias("kind"),
                F.xxhash64(F.lit(kind), spec.normal_form(match["value"])).alias(
                    "entity"
                ),
            ),
        )

    identifiers = F.sort_array(
        F.concat(
            *[find_by_kind(kind, spec) for kind, spec in _IDENTIFIER_SPECS.items()]
        )
    )
    return F.when(text.rlike(_PREFILTER_PATTERN), identifiers).otherwise(F.array())
