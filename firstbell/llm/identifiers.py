"""Built-in expressions that find identifiers in a text, with their places in code points and their surroundings."""

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    exists,
    forall,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    rtrim,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from firstbell.llm.arrays import let, cumulative_fold

MIN_CANDIDATE_CHARS = 6
_CONTEXT_CHARS = 48


class PiiType(NamedTuple):
    """A kind of personal data. Every match of ``pattern`` holds ``mark``, and only those that are ``valid`` count."""

    mark: str
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(12, 19), passes).otherwise(False)


# The look-behinds and possessive quantifiers change no match. They keep the search linear, and off the call stack,
# on very long runs of letters or digits.
PII_TYPES = {
    "email": PiiType(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": PiiType(".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4),
    "card": PiiType("", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    "phone": PiiType(
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}

# A candidate is a token with a digit or an @. It goes on across the spaces and brackets between groups of digits.
_TOKEN = "[A-Za-z0-9_.%+@/-]"
_CANDIDATE = rf"(?<!{_TOKEN})[A-Za-z_.%+/-]*+[0-9@]{_TOKEN}*+(?:(?<=[0-9])[ ()]{{1,2}}+(?=[0-9]){_TOKEN}++)*+"


def may_contain_identifiers(text: Column) -> Column:
    return text.rlike("[0-9@]")


def find_validated_spans(text: Column) -> Column:
    """The ``start``, ``kind`` (its place in ``KINDS``) and ``end`` of the valid matches of each kind."""

    def spans(number: int, kind: PiiType) -> Column:
        valid = F.filter(
            _matches(text, kind.pattern, kind.mark),
            lambda match: kind.valid(match["value"]),
        )
        return transform(
            valid, lambda match: span(match["start"], number, match["end"])
        )

    return concat(
        *(spans(number, kind) for number, kind in enumerate(PII_TYPES.values()))
    )


def span(start: Column, kind: int, end: Column) -> Column:
    """A span whose fields sort by start, then by kind."""
    return struct(start.alias("start"), lit(kind).alias("kind"), end.alias("end"))


def contains_validated_match(value: Column) -> Column:
    """Whether a string holds a valid match of any kind."""
    tests = (
        exists(regexp_extract_all(value, lit(kind.pattern), 0), kind.valid)
        for kind in PII_TYPES.values()
    )
    return reduce(operator.or_, tests)


def extract_candidates(text: Column) -> Column:
    """The ``start``, ``end``, ``value`` and lexical ``patterns`` of everything that could be an identifier."""

    def describe(match: Column) -> Column:
        value = rtrim(match["value"], lit("./%+-"))
        return struct(
            match["start"].alias("start"),
            (match["start"] + length(value)).alias("end"),
            value.alias("value"),
            _patterns(match["before"], match["after"]).alias("patterns"),
        )

    def long_enough(match: Column) -> Column:
        return length(match["value"]) >= MIN_CANDIDATE_CHARS

    return F.filter(
        transform(F.filter(_matches(text, _CANDIDATE), long_enough), describe),
        long_enough,
    )


def _patterns(before: Column, after: Column) -> Column:
    """The slot with the word before it, with two words before, with one on each side, and with two after it."""

    def words(context: Column, pattern: str) -> Column:
        return nullif(
            regexp_extract(regexp_replace(lower(context), r"\s+", " "), pattern, 0),
            lit(""),
        )

    slot = lit("<ID>")
    last_word = words(before, r"\p{L}++\P{L}*+\z")
    return array_compact(
        array(
            concat(last_word, slot),
            concat(words(before, r"\p{L}++\P{L}++\p{L}++\P{L}*+\z"), slot),
            concat(last_word, slot, words(after, r"^\P{L}*+\p{L}++")),
            concat(slot, words(after, r"^\P{L}*+\p{L}++\P{L}++\p{L}++")),
        )
    )


def _matches(text: Column, pattern: str, mark: str = "") -> Column:
    """The leftmost matches that do not overlap. Their places follow from the lengths of the gaps between them."""

    def place(values: Column, gaps: Column) -> Column:
        def match(ends: Column, value: Column, index: Column) -> Column:
            return struct(
                (ends[index + 1] - length(value)).alias("start"),
                ends[index + 1].alias("end"),
                value.alias("value"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        strides = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return let(
            cumulative_fold(strides, operator.add),
            lambda ends: transform(values, lambda v, i: match(ends, v, i)),
        )

    def with_gaps(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: place(values, gaps),
        )

    searched = when(text.contains(mark), text).otherwise("")
    return let(regexp_extract_all(searched, lit(pattern), 0), with_gaps)
