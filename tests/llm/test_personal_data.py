"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from sheetdock.llm import jobs
from sheetdock.llm.personal_data import BASE_DETECTORS, scan_documents
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_rows,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def scan_texts(spark, texts, *args):
    scanned_df = scan_documents(
        documents(spark, list(enumerate(texts))), *args
    ).orderBy("doc_id")
    return scanned_df.collect()


def test_spans_match_reference_regexes(spark):
    rng = random.Random(4)
    fragments = [
        *"0127 .-+@_a(😀",
        "255.",
        "256.",
        "0000000000001.",
        "x.y",
        "4111 1111",
        "a@b.c",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        *(row[1] for row in make_edge_case_rows()),
    ]
    actual = [
        [span[:3] for span in row.spans]
        for row in scan_texts(spark, texts, BASE_DETECTORS)
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_DETECTORS)


def test_scans_long_runs_and_many_matches_in_linear_time(spark):
    texts = [
        "a" * 300_000 + " @",
        "1 " * 200_000,
        "1" * 300_000,
        "x@y" + ".z" * 100_000,
        "a@b.c " * 20_000,
    ]
    rows = scan_texts(spark, texts)
    assert [len(row.spans) for row in rows] == [0, 0, 0, 1, 20_000]
    assert rows[-1].redacted == "[EMAIL] " * 20_000


def test_extended_detectors_use_checksums_and_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 now": "pay to [IBAN] now",
        "pay to GB83 WEST 1234 5698 7654 32 now": None,
        "BE68 5390 0754 7034 BIC GKCCBEBB": "[IBAN] BIC GKCCBEBB",
        "ES9121000418450200051332 EUR 1200": "[IBAN] EUR 1200",
        "BE68 5390 0754 7034 DE89 3704 0044 0532 0130 00": "[IBAN] [IBAN]",
        "my SSN is 219-09-9999": "my SSN is [SSN]",
        "part 219-09-9999": None,
        "SSN 000-09-9999": None,
        "call (202) 555-0143": "call [LOCAL_PHONE]",
        "call about order 202-555-0143": None,
        "call +1 (202) 555-0143": "call [PHONE]",
        "born 1990-02-03": "born [BIRTH_DATE]",
        "due 1990-02-03": None,
        "😀 4111111111111111@x.org, 10.0.0.1": "😀 [EMAIL], [IP]",
        None: None,
    }
    redacted = [row.redacted for row in scan_texts(spark, list(expected))]
    assert redacted == [after or before for before, after in expected.items()]


def test_context_adjusts_score_without_dropping_base_detector_spans(spark):
    rows = scan_texts(spark, ["version 1.2.3.4", "see 1.2.3.4", "host 1.2.3.4"])
    assert [row.spans[0].score for row in rows] == [0.25, 0.6, 0.95]


def test_pii_job_matches_reference_on_sample_data(spark):
    expected = Counter()
    for doc_id, text, *_ in read_sample_rows():
        spans = find_reference_spans(text)
        serialized = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        counts = (
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_DETECTORS
        )
        expected[
            doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized
        ] += 1
    assert (
        collect_row_counts(
            jobs.personal_data_spans(spark, get_sample_dir()).drop("top_score")
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_texts(spark, []) == []
