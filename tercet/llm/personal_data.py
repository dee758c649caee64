"""Finding e-mail addresses, IP addresses, card numbers and phone numbers with built-in expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tercet.functions.arrays import let
from tercet.llm.spans import fields, matches


class PiiType(NamedTuple):
    """A kind of personal data: a string that every match holds, its pattern, and the test a match must pass."""

    name: str
    marker: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(12, 19)
        & F.call_function("luhn_check", digits),
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The look-behinds and possessive quantifiers change no match. They keep matching linear in the length of a word,
# and keep long runs from overflowing the JVM's stack.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
PII_TYPES = (
    PiiType("email", "@", EMAIL_PATTERN, F.isnotnull),
    PiiType("ip", ".", IP_PATTERN, _is_ipv4_address),
    PiiType("card", "", CARD_PATTERN, _is_card_number),
    PiiType("phone", "+", PHONE_PATTERN, _is_phone_number),
)


def detect_pii(text: Column) -> Column:
    """The personal data in a non-null text: structs of ``start``, ``kind`` (a place in ``KINDS``), ``end``, ``value``.

    Each kind is matched on its own, leftmost and without overlaps. A match that fails its test is dropped, and no
    part of it is tried again.
    """

    def of_kind(number: int, kind: PiiType) -> Column:
        searched = F.when(text.contains(kind.marker), text).otherwise("")
        valid = F.filter(
            matches(searched, kind.pattern), lambda one: kind.is_valid(one.value)
        )
        return F.transform(
            valid,
            lambda one: fields(
                start=one.start, kind=F.lit(number), end=one.end, value=one.value
            ),
        )

    return F.concat(*(of_kind(number, kind) for number, kind in enumerate(PII_TYPES)))
