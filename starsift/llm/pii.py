"""Detect and mask personally identifiable information (PII) using only built-in Spark functions.

For each kind of PII, a regular expression finds leftmost, non-overlapping candidate spans; a validator accepts or
rejects each one; and context keywords raise or lower its score. Spans of different kinds may overlap. The patterns
never backtrack into a repeated group, so long runs of digits or letters cannot overflow the stack or take quadratic
time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.columns import let, prefix_scan, text_or_empty

MIN_SCORE = 0.5

_CONTEXT_BOOST = 0.3
_CONTEXT_PENALTY = 0.2
_CONTEXT_BEFORE = 40
_CONTEXT_AFTER = 20


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one kind of PII. Texts that do not match the cheap prefilter regex ``needs`` are skipped."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting: Sequence[str]
    doubting: Sequence[str] = ()
    needs: str = "[0-9]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(digit, position)`` over the digits, where the rightmost digit is at position 0."""
    terms = F.transform(F.split(F.reverse(digits), "").cast("array<int>"), term_fn)
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(value)
    return F.when(
        F.length(digits).between(13, 19), _digit_sum(digits, luhn_term) % 10 == 0
    ).otherwise(False)


def is_iban(value: Column) -> Column:
    """Check that the value has 15 to 34 characters, ignoring spaces, and a valid IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    compact = F.replace(value, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    return F.length(compact).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def is_routing_number(value: Column) -> Column:
    """Validate the ABA checksum of a nine-digit routing number (repeating weights 3, 7, 1, modulo 10)."""
    return (
        _digit_sum(
            value, lambda digit, position: digit * F.get(F.lit([1, 7, 3]), position % 3)
        )
        % 10
        == 0
    )


def is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


# At the default threshold, the first five kinds are reported in any context; the rest require a supporting keyword.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        score=0.9,
        supporting=("contact", "email", "mail", "write"),
        needs="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_ip_address,
        score=0.7,
        supporting=("address", "client", "host", "ip", "server"),
        doubting=("build", "release", "section", "version"),
    ),
    Recogniser(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        is_card_number,
        score=0.7,
        supporting=(
            "amex",
            "card",
            "credit",
            "cvv",
            "debit",
            "expires",
            "mastercard",
            "visa",
        ),
        doubting=("imei", "invoice", "isbn", "order", "serial", "tracking"),
    ),
    Recogniser(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        score=0.7,
        supporting=("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        is_iban,
        score=0.8,
        supporting=("account", "bank", "iban", "transfer"),
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        score=0.4,
        supporting=("social security", "ssn", "taxpayer"),
    ),
    Recogniser(
        "routing",
        r"\b[0-9]{9}\b",
        is_routing_number,
        score=0.3,
        supporting=("aba", "routing", "transit"),
    ),
    Recogniser(
        "local_phone",
        r"(?<![0-9+])(?<![0-9)][\x20.-])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20.-])[0-9]{3,4}[\x20.-]?[0-9]{3,4}\b",
        lambda value: F.length(_extract_digits(value)).between(9, 12),
        score=0.3,
        supporting=("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
        doubting=("invoice", "order", "serial"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, the PII ``spans`` and the ``masked`` text for every row, regardless of id, without a shuffle.

    A span has ``kind``, ``start``, ``end`` and ``score``; offsets are zero-based code points and ``end`` is exclusive.
    Spans are ordered by recogniser, then by start offset. A null text yields no spans and an empty masked text.
    """
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    # Explode a single-element array to stop the optimizer from inlining the search into each use of its result.
    spans = F.explode(F.array(find_pii_spans(F.col("text"), recognisers, min_score)))
    spans_df = texts_df.select("doc_id", "text", spans.alias("spans"))
    return spans_df.select(
        "doc_id", "spans", mask_spans(F.col("text"), F.col("spans")).alias("masked")
    )


def find_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the validated PII spans in a text that score at least ``min_score``."""
    prefilters = list(dict.fromkeys(recogniser.needs for recogniser in recognisers))

    def run_recognisers(prefilter_hits: Column) -> Column:
        spans_by_kind = (
            F.when(
                prefilter_hits[prefilters.index(recogniser.needs)],
                _find_match_spans(text, recogniser),
            ).otherwise(F.array())
            for recogniser in recognisers
        )
        return F.filter(
            F.concat(*spans_by_kind), lambda span: span["score"] >= min_score
        )

    return let(F.array(*map(text.rlike, prefilters)), run_recognisers)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``<EMAIL>``. Overlapping spans are merged."""

    def build_masked_text(sorted_spans: Column, max_ends: Column) -> Column:
        def mask_segment(span: Column, index: Column) -> Column:
            previous_end = F.get(max_ends, index)
            preceding_text = F.substr(
                text, previous_end + 1, span["start"] - previous_end
            )
            return F.when(
                span["start"] >= previous_end,
                F.format_string("%s<%s>", preceding_text, F.upper(span["kind"])),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, mask_segment), ""),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        running_max = prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest)
        return let(
            running_max, lambda max_ends: build_masked_text(sorted_spans, max_ends)
        )

    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(F.sort_array(sortable_spans), mask_sorted_spans)


def _find_match_spans(text: Column, recogniser: Recogniser) -> Column:
    """Return the validated, scored spans for one recogniser.

    Spark returns regex matches without offsets, so these are derived from the cumulative lengths of the matches and
    the gaps between them.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            value = F.get(matches, index)
            left_context = F.right(F.get(gaps, index), F.lit(_CONTEXT_BEFORE))
            right_context = F.left(F.get(gaps, index + 1), F.lit(_CONTEXT_AFTER))
            span = F.struct(
                F.lit(recogniser.kind).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                _score(recogniser, F.concat_ws(" ", left_context, right_context)).alias(
                    "score"
                ),
            )
            return F.when(recogniser.is_valid(value), span)

        segment_lengths = F.transform(
            matches, lambda value, index: F.length(F.get(gaps, index)) + F.length(value)
        )
        ends = prefix_scan(segment_lengths, lambda left, right: left + right)
        return F.filter(F.transform(ends, build_span), lambda span: span.isNotNull())

    matches = F.regexp_extract_all(text, F.lit(recogniser.pattern), 0)
    return let(
        F.struct(
            matches.alias("matches"), F.split(text, recogniser.pattern).alias("gaps")
        ),
        build_spans,
    )


def _score(recogniser: Recogniser, context: Column) -> Column:
    score = F.lit(recogniser.score)
    for keywords, adjustment in (
        (recogniser.supporting, _CONTEXT_BOOST),
        (recogniser.doubting, -_CONTEXT_PENALTY),
    ):
        if keywords:
            score += F.when(
                context.rlike(rf"(?i)\b(?:{'|'.join(keywords)})\b"), adjustment
            ).otherwise(0.0)
    return F.least(F.round(score, 2), F.lit(1.0))
