"""All addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, words
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.pii import find_personal_data, redact_personal_data


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])) % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_FORMATS[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_discovered_values(spark, texts, **options):
    detections = collect_sorted_rows(
        find_personal_data(make_documents_df(spark, texts), **options)
    )
    return {
        texts[n][start:end]
        for n, spans in detections
        for kind, start, end in spans
        if kind not in REFERENCE_FORMATS
    }


def test_base_spans_match_reference_regexes(spark):
    parts = [
        *"@.-_+ ()\né\U0001f600",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "a@b.c",
        "+1 (555) 010",
        "0000000",
    ]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "00000000000000001."]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        *EDGE_CASE_TEXTS,
    ]
    detections = collect_sorted_rows(
        find_personal_data(make_documents_df(spark, texts))
    )
    base_spans = [
        [span for span in spans if span.kind in REFERENCE_FORMATS]
        for _, spans in detections
    ]
    assert base_spans == [reference_base_spans(text or "") for text in texts]
    assert {span.kind for spans in base_spans for span in spans} == set(
        REFERENCE_FORMATS
    )


def test_bootstraps_new_identifiers_and_patterns_from_seeds(spark):
    phrases = [f"reach me at user{n}@example.org" for n in range(12)]
    phrases += [f"reach me at HB-10{n}77" for n in range(8)]
    phrases += [f"locker badge: HB-10{n}77" for n in range(8)] + [
        "locker badge: 99Z4410"
    ]
    phrases += [f"we met at {word}" for word in words(1, 60)] + [
        "we met at 20240101",
        "order 55512345",
    ]
    texts = [
        " ".join([*words(n, 3), phrase, *words(n + 500, 3)])
        for n, phrase in enumerate(phrases)
    ]
    assert collect_discovered_values(spark, texts) == {
        f"HB-10{n}77" for n in range(8)
    } | {"99Z4410"}


def test_seeds_from_known_values_and_credentials_without_propagating_common_values(
    spark,
):
    phrases = [f"patient no. P{n}00123" for n in range(7)] + [
        'token = "f00dfeed1234"',
        "saw f00dfeed1234",
    ]
    phrases += ["patient no. 2024-01-01"] + [
        f"{word} 2024-01-01" for word in words(2, 20)
    ]
    texts = [
        " ".join([*words(n, 2), phrase, *words(n + 500, 2)])
        for n, phrase in enumerate(phrases)
    ]
    known_df = make_df(spark, "value string", [(f"P{n}00123",) for n in range(4)])
    assert collect_discovered_values(spark, texts, known=known_df) == {
        f"P{n}00123" for n in range(7)
    } | {"f00dfeed1234"}


def test_redaction_handles_overlaps_edge_cases_and_very_long_texts(spark):
    repetitive_text = "x" * 300_000 + " " + "1 " * 200_000 + "; " + "a." * 100_000
    cases = [
        (
            1,
            "\ufeff\U0001f600 a@10.0.0.1\ufeff or +1 555 010 0199.",
            "\ufeff\U0001f600 [EMAIL]\ufeff or [PHONE].",
        ),
        (2, "10.0.0.1", "[IP]"),
        (2, "10.0.0.1", "[IP]"),
        (2, prose(1), prose(1)),
        (None, "password=hunter22", "password=[SECRET]"),
        (3, repetitive_text + " b@example.org", repetitive_text + " [EMAIL]"),
        (4, "é c@example.org " * 20_000, "é [EMAIL] " * 20_000),
        *((5, text, text) for text in EDGE_CASE_TEXTS),
    ]
    ids, texts, expected = zip(*cases)
    docs = make_documents_df(spark, texts, ids)
    redacted_df = redact_personal_data(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        make_documents_df(spark, expected, ids)
    )
    assert "Python" not in redacted_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
