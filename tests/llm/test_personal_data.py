"""Tests for PII detection: well-formed identifiers against reference regexes, and context-based discovery.

All names, addresses and numbers in these tests are synthetic.
"""

import re
import time
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from obslake.llm import queries
from obslake.llm.identifiers import mentions
from obslake.llm.personal_data import find_personal_data, redact
from obslake.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    stored,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "é",
    "_",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "1.2",
    ".0255",
    ".256",
    "4111",
    "111111",
    "٣",
]


def is_valid_pii(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_terms = [
            digit * (1 + index % 2) for index, digit in enumerate(reversed(digits))
        ]
        return (
            16 <= len(digits) <= 19
            and sum(digit - 9 * (digit > 9) for digit in luhn_terms) % 10 == 0
        )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


def find_valid_pii_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid_pii(kind, match[0])
    ]


def discovered(spark, texts: list[str], **options) -> set[tuple[str, str]]:
    rows_by_id = collect_by_id(
        find_personal_data(make_documents_df(spark, texts), **options).documents
    )
    spans = (
        (texts[doc_id], span)
        for doc_id, row in rows_by_id.items()
        for span in row["spans"]
        if span["discovered"]
    )
    return {(span["kind"], text[span["start"] : span["end"]]) for text, span in spans}


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_matching_agrees_with_reference_regexes(text):
    assert [
        mention[:3] for mention in mentions(text) if mention[0]
    ] == find_valid_pii_spans(text)


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1 ", "a.", "@", "+1", "(1", "a@b"):
        mentions(fragment * 200_000 + " 5 @")
    assert time.process_time() - start_time < 20


def test_personal_data_query_reports_all_well_formed_spans(spark, corpus):
    results_by_id = collect_by_id(queries.personal_data_spans(spark, corpus))
    documents = stored(corpus, "documents").to_pylist()
    assert len(results_by_id) == len(documents)
    for row in documents:
        spans, result = (
            find_valid_pii_spans(row["text"] or ""),
            results_by_id[row["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            result["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [result[f"n_{kind}"] for kind in PII_PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert set(serialized_spans) <= set(result["spans"].split(","))
        assert not result["spans"] or re.search("[0-9@]", row["text"])


def test_discovered_identifiers_bootstrap_new_patterns(spark):
    local_numbers = [f"(555) 010-{number:04d}" for number in range(12)]
    texts = [
        *(f"Please call +1 555 020 {number:04d}" for number in range(60)),
        *(f"Please call {number}." for number in local_numbers),
        *(f"Home fax {number}" for number in local_numbers),
        "Home fax 555-0199",
        "Order number 555-0777 shipped in 2024.",
    ]
    expected_first_pass = {("phone", number) for number in local_numbers}
    assert discovered(spark, texts, max_passes=1) == expected_first_pass
    assert discovered(spark, texts) == expected_first_pass | {("phone", "555-0199")}


def test_no_pattern_is_learned_from_duplicates_or_mixed_kinds(spark):
    duplicate_texts = ["Mail to ann@example.org"] * 50 + ["Mail to box-4711"]
    mixed_kind_texts = [
        f"See {value}"
        for n in range(20)
        for value in (f"user{n}@example.org", f"192.0.2.{n}")
    ] + ["See page-123"]
    assert discovered(spark, duplicate_texts + mixed_kind_texts) == set()


def test_custom_seeds_bootstrap_new_identifier_kind(spark):
    badges = [f"EMP-{number:05d}" for number in range(9)]
    seeds = create_small_dataframe(
        spark,
        [*(("badge", badge) for badge in badges[:8]), (None, None)],
        "kind string, value string",
    )
    identifiers = discovered(
        spark, [f"Staff badge {badge} was used" for badge in badges], seeds=seeds
    )
    assert identifiers == {("badge", badge) for badge in badges}


def test_redact_handles_edge_case_rows(spark):
    rows = [
        (1, "😀 ann@example.org!"),
        (1, "😀 ann@example.org!"),
        (None, "root@192.0.2.1 x"),
        (2, None),
    ]
    documents = add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    annotated_df = find_personal_data(
        documents, keep=["doc_id", "text", "row", "spans"]
    ).documents
    expected = [(1, "😀 [email]!"), (1, "😀 [email]!"), (None, "[email] x"), (2, "")]
    assert_rows_equal(
        redact(annotated_df).filter("row = 'extra'").select("doc_id", "text"), expected
    )
