"""All addresses, account numbers and phone numbers here are synthetic or published examples."""

import random
import re

from starsift.llm.pii import detect_pii
from tests.llm.support import EDGE_CASE_TEXTS, corpus
from tests.support import get_final_plan, get_optimized_plan


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def scan_for_pii(spark, texts, **options):
    return sorted(detect_pii(corpus(spark, enumerate(texts)), **options).collect())


def test_core_pii_types_match_reference_regexes_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"a@b.example.com jo_1@x.org 4111111111111111 4111-1111-1111-1112 192.0.2.1 256.1.1.1 00000000000001".split(),
        *(
            "4000 0000 0000 0002",
            "+1 (555) 010-0199",
            "+4420",
            "version ",
            "order ",
            " ",
            " ",
            " ",
        ),
        *"._-+@(7é👍\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    actual = [
        [span[:3] for span in row.spans if span.kind in REFERENCE_RULES]
        for row in scan_for_pii(spark, texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
        "pay DE89370400440532013000.": "pay <IBAN>.",
        "pay DE88370400440532013000.": None,
        "SSN: 078-05-1120": "SSN: <SSN>",
        "SSN: 666-05-1120": None,
        "part 078-05-1120": None,
        "routing 011000015": "routing <ROUTING>",
        "routing 011000016": None,
        "(555) 010-0199 is my mobile": "<LOCAL_PHONE> is my mobile",
        "lot 555-010-0199": None,
        "👍 call +1 (555) 010-0199 or 192.0.2.1@example.com!": "👍 call <PHONE> or <IP>!",
    }
    assert [row.masked for row in scan_for_pii(spark, expected)] == [
        masked or text for text, masked in expected.items()
    ]


def test_context_adjusts_confidence_score(spark):
    texts = ["server 192.0.2.1", "192.0.2.1", "version 192.0.2.1"]
    assert [row.spans[0].score for row in scan_for_pii(spark, texts)] == [1.0, 0.7, 0.5]
    assert [len(row.spans) for row in scan_for_pii(spark, texts, min_score=0.6)] == [
        1,
        1,
        0,
    ]


def test_fully_scans_edge_case_texts_long_runs_and_many_matches(spark):
    long_runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "x" * 200_000 + "@",
        "12, " * 30_000,
        "+1" + "(" * 100_000,
    ]
    rows = scan_for_pii(
        spark, [*EDGE_CASE_TEXTS, *(f"{run} a@b.c{'.d' * 20_000}" for run in long_runs)]
    )
    assert [row.masked for row in rows] == [text or "" for text in EDGE_CASE_TEXTS] + [
        f"{run} <EMAIL>" for run in long_runs
    ]


def test_every_row_is_scanned_once_in_the_jvm(spark):
    result_df = detect_pii(corpus(spark, [(1, "a@b.c"), (1, "a@b.c"), (None, "a@b.c")]))
    assert [len(row.spans) for row in result_df.collect()] == [1, 1, 1]
    assert not re.search("Python|Arrow", get_final_plan(result_df))
    assert get_optimized_plan(result_df).count(r"(?<![0-9])[0-9]++\.") == 2
    assert detect_pii(corpus(spark, [])).count() == 0
