"""Detect and redact PII using regex matching, checksum validation and context scoring.

Detection is a single column expression, so it needs no shuffle or Python UDF. The patterns use
possessive quantifiers and match only from the start of a run, so very long runs of digits or
letters take linear time and cannot overflow the stack.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    format_string,
    isnotnull,
    least,
    left,
    lit,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from tabseries.llm.expressions import (
    let,
    find_all_matches,
    or_empty,
    replace_spans,
    prefix_scan,
    total,
    with_struct_fields,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

# Words suggesting that a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "sku",
    "version",
)

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Matches of `pattern` that pass the `confirm` validator get the base `score`. A nearby `context`
    word adds `CONTEXT_BOOST`, and one of `NEGATIVE_CONTEXT_WORDS` subtracts `CONTEXT_PENALTY`.
    `marker` is a cheap prefilter pattern: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = isnotnull
    marker: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    def weight_digit(character: Column, position: Column) -> Column:
        value = (F.ascii(character) - ord("0")) * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    return total(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN checksum (ISO 7064).

    With the first four characters moved to the end and A to Z read as 10 to 35, the number modulo
    97 must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid_card(match: Column) -> Column:
        return F.length(_extract_digits(match)).between(
            min_digits, max_digits
        ) & passes_luhn(_extract_digits(match))

    return is_valid_card


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _has_letters_and_digits(match: Column) -> Column:
    return match.rlike("[A-Za-z]") & match.rlike("[0-9]")


def _iban_pattern() -> str:
    """Build the IBAN regex, using per-country lengths to exclude a trailing bank code or amount."""
    country_patterns = (
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    fallback_pattern = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"


_DIGIT_RUN = r"[0-9](?:[\x20-]?[0-9])++"
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SECRET_WORDS = ("password", "passwd", "secret", "token", "key", "apikey")

# Valid matches of these are always reported: `CONTEXT_PENALTY` cannot drop them below `MIN_SCORE`.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        ("ip", "host", "server", "address"),
        _is_ip,
    ),
    Recognizer("card", _DIGIT_RUN, 0.8, _CARD_WORDS, _make_card_validator(16, 19)),
    Recognizer("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.75, _PHONE_WORDS, _is_phone),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        _iban_pattern(),
        0.8,
        ("iban", "bank", "account", "konto", "compte", "cuenta"),
        passes_mod_97,
    ),
    Recognizer(
        "short_card", _DIGIT_RUN, 0.3, _CARD_WORDS, _make_card_validator(13, 15)
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        ("ssn", "social security"),
        _is_valid_ssn,
    ),
    Recognizer(
        "access_key", r"\bAKIA[0-9A-Z]{16}\b", 0.9, _SECRET_WORDS, marker="AKIA"
    ),
    Recognizer(
        "secret",
        r"""(?<=[=:"'] ?)[A-Za-z0-9_+/-]{8,}+""",
        0.2,
        _SECRET_WORDS,
        _has_letters_and_digits,
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (kind, start, end, score) spans, in recognizer order and then by start.

    Offsets are zero-based, in code points and end-exclusive. Within a kind, matches are leftmost
    and non-overlapping, and a match that fails validation is dropped without a retry. Spans of
    different kinds may overlap.
    """
    text = or_empty(text)
    markers = list(dict.fromkeys(recognizer.marker for recognizer in recognizers))

    def run_recognizers(has_marker: Column) -> Column:
        span_arrays = (
            when(
                has_marker[markers.index(r.marker)], _find_recognizer_spans(text, r)
            ).otherwise(array())
            for r in recognizers
        )
        return F.filter(concat(*span_arrays), lambda span: span["score"] >= min_score)

    return let(array(*map(text.rlike, markers)), run_recognizers)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `pii_spans` column by applying `find_pii_spans` to `text`, preserving duplicate rows.

    A null or empty text has no spans.
    """
    spans = find_pii_spans(col("text"), recognizers, min_score)
    return with_struct_fields(docs, struct(spans.alias("pii_spans")))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    All rows and columns are preserved. Overlapping spans share one placeholder. Texts without
    spans, including nulls, are unchanged.
    """

    def redact(spans: Column) -> Column:
        return replace_spans(
            col("text"), spans, lambda span: format_string("[%s]", upper(span["kind"]))
        )

    spans = find_pii_spans(col("text"), recognizers, min_score)
    return with_struct_fields(docs, struct(let(spans, redact).alias("text")))


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for every match. Matches that fail validation have a null score.

    The text alternates between gaps and matches, starting and ending with a gap, so cumulative
    lengths give the offsets and the adjacent gaps give the context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(ends: Column, match: Column, i: Column) -> Column:
            score = _score_with_context(recognizer, gaps[i], gaps[i + 1])
            return struct(
                lit(recognizer.kind).alias("kind"),
                (ends[i + 1] - F.length(match)).alias("start"),
                ends[i + 1].alias("end"),
                when(recognizer.confirm(match), score).alias("score"),
            )

        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            prefix_scan(lengths),
            lambda ends: transform(matches, lambda m, i: build_span(ends, m, i)),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(find_all_matches(text, recognizer.pattern), build_spans_if_matched)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    def adjust_score(context: Column) -> Column:
        def contains_any(words: Sequence[str]) -> Column:
            alternation = "|".join(map(re.escape, words)) or "(?!)"
            return context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})"
            ).cast("int")

        adjustment = CONTEXT_BOOST * contains_any(
            recognizer.context
        ) - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
        return F.round(least(recognizer.score + adjustment, lit(1.0)), 4)

    window_size = lit(CONTEXT_CHARS)
    return let(
        concat_ws(" ", right(before, window_size), left(after, window_size)),
        adjust_score,
    )
