"""Column expressions that extract candidate PII mentions and their context from a text.

Offsets are in code points, and end offsets are exclusive. All patterns run in linear time and
constant stack space, even on very long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.arrays import bind_once

# Maximum number of context characters captured on each side of a mention.
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class Detector:
    """A regex and a predicate that validates its matches.

    Matches are leftmost and non-overlapping. Rejected matches are not retried.
    """

    kind: str | None
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(
        r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$))++$"
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


# PII that can be detected from its format alone.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

# Candidate identifiers: six or more characters including a digit or an @. Segments may be
# separated by punctuation or, between digits, by single spaces.
IDENTIFIER_DETECTOR = Detector(
    None,
    r"(?<![\w.%+@/-])[A-Za-z_.%+/-]*+[0-9@]"
    r"(?:\w++|[.%+@/-]++(?=\w)|(?<=[0-9])(?:\) ?| \(?)(?=[0-9]))*+",
    lambda value: F.length(value) >= 6,
)


def find_mentions(text: Column, detector: Detector) -> Column:
    """Return an array of (start, end, kind, value, before, after) structs in text order.

    ``before`` and ``after`` hold the surrounding context. Offsets are computed as a prefix sum of
    match and gap lengths, because each position lookup would be linear in the string's length.
    """

    def build_mentions(values: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.lit(detector.kind).cast("string").alias("kind"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(_prefix_scan(lengths, add), build_mention)

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, detector.pattern))
        return bind_once(gaps, lambda bound_gaps: build_mentions(values, bound_gaps))

    matches = bind_once(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_matches
    )
    return F.filter(matches, lambda match: detector.accepts(match["value"]))


def exclude_overlapping(candidates: Column, known: Column) -> Column:
    """Drop ``candidates`` that overlap any ``known`` mention, using a single sweep-line pass."""

    def to_events(mentions: Column, endpoint: str, is_known: bool) -> Column:
        return F.transform(
            mentions,
            lambda m: F.struct(
                m[endpoint].alias("place"),
                F.lit(is_known).alias("is_known"),
                m.alias("mention"),
            ),
        )

    def sweep(events: Column) -> Column:
        def keep_if_disjoint(event: Column, max_end: Column) -> Column:
            mention = event["mention"]
            return F.when(~event["is_known"] & (max_end <= mention["start"]), mention)

        ends = F.transform(
            events, lambda e: e["is_known"].cast("int") * e["mention"]["end"]
        )
        return F.array_compact(
            F.zip_with(events, _prefix_scan(ends, F.greatest), keep_if_disjoint)
        )

    all_events = F.concat(
        to_events(candidates, "end", False), to_events(known, "start", True)
    )
    return bind_once(F.sort_array(all_events), sweep)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
        return F.aggregate(steps, values, scan_step)

    return bind_once(numbers, scan)
