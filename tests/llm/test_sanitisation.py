"""Tests for PII detection against reference regexes, and for quasi-identifier redaction.

All names, addresses and numbers in these tests are synthetic.
"""

import random
import re

import pytest

from billsift.llm.sanitisation import TERM, sanitise
from tests.llm.support import documents, edge_case_rows, make_prose, read_sample_rows
from tests.support import assert_same_rows


def digits(text):
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn(text):
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits(text)[-2::-2])
    return (
        12 <= len(digits(text)) <= 19
        and (sum(digits(text)[::-2]) + sum(doubled)) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def find_pii_spans(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def make_fuzz_text(seed):
    parts = [
        "4111 1111 1111 1111",
        "10.0.0.1",
        "256",
        "0000255",
        "+1 (555) 010-9999",
        "a@b.c",
        "7",
    ]
    return "".join(
        random.Random(seed).choices([*parts, *"..@+- \n_xé😀", "9" * 12], k=25)
    )


def test_pii_spans_match_reference_regexes(spark, small_dir):
    rows = [
        *read_sample_rows(small_dir),
        *((1000 + n, make_fuzz_text(n)) for n in range(500)),
        *edge_case_rows(),
    ]
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != TERM])
        for row in sanitise(documents(spark, rows)).collect()
    ]
    assert_same_rows(actual, [(doc_id, find_pii_spans(text)) for doc_id, text in rows])


def test_masks_pii_and_handles_very_long_tokens(spark):
    long_tokens = " ".join(["x" * 200_000, "1" * 200_000, "2-" * 50_000])
    cases = {
        "😀 Mail jo@example.org, or ping 10.0.0.1.": "😀 Mail [EMAIL], or ping [IP].",
        "Call +378282246310005 now": "Call [PHONE] now",
        f"{long_tokens} a@b{'.c' * 50_000}": f"{long_tokens} [EMAIL]",
        "Version 1.2.3.456 has nothing to hide": "Version 1.2.3.456 has nothing to hide",
        "é a@b.co " * 40_000: "é [EMAIL] " * 40_000,
        None: "",
    }
    result = sanitise(documents(spark, list(enumerate(cases))))
    assert_same_rows(result.select("doc_id", "text"), list(enumerate(cases.values())))


@pytest.mark.usefixtures("at_any_size")
def test_quasi_identifiers_are_generalised_or_redacted(spark):
    rows = [
        (1, "Ask Marwick Zybell on +1 555 010 9999 today. ZYBELL will answer."),
        (2, "Ask for Zybell, Marwick: +1 (555) 010-9999."),
        (3, "Ask Quillon at q@example.org."),
        (4, "Ask Quillon at q@example.org."),
        *((n, f"Ask many. {make_prose(n, 6)} help@example.org") for n in range(10, 70)),
        *((n, f"Ask many more. {make_prose(n)}") for n in range(70, 200)),
    ]
    result = {row.doc_id: row for row in sanitise(documents(spark, rows)).collect()}
    assert (
        result[1].text == "Ask ma* [REMOVED] on [PHONE] today. [REMOVED] will answer."
    )
    assert result[2].text == "Ask for [REMOVED], ma*: [PHONE]."
    assert [s[:3] for s in result[2].spans] == [
        (TERM, 8, 14),
        (TERM, 16, 23),
        ("phone", 25, 42),
    ]
    assert result[3].text == result[4].text == "Ask qu* [REMOVED] [EMAIL]."
    assert all(result[n].text.startswith("Ask many.") for n in range(10, 70))
    assert all(result[n].text == text for n, text in rows if n >= 70)


def test_terms_are_counted_and_redacted_at_any_distance_from_pii(spark):
    filler = "and so on " * 30
    rows = [
        (1, f"Zybell {filler}+1 555 010 9999"),
        (2, f"+1 555 010 9999 {filler}Zybell"),
        (3, "Quillon q@example.org"),
        (4, "q@example.org Quillon"),
        (5, f"Quillon {filler}q@example.org"),
        (6, f"Quillon {filler}"),
        *((n, f"{filler}{n}") for n in range(10, 200)),
    ]
    result = {
        row.doc_id: row.text for row in sanitise(documents(spark, rows)).collect()
    }
    assert result[1] == f"[REMOVED] {filler}[PHONE]"
    assert result[2] == f"[PHONE] {filler}[REMOVED]"
    assert result[5] == f"[REMOVED] {filler}[EMAIL]"
    assert all(result[n] == text for n, text in rows if n >= 6)


def test_evaluates_terms_that_cooccur_with_an_entity_in_one_document(spark):
    rows = [
        (1, "Ask Quillon at q@example.org."),
        (2, "Ask Xanthe at 10.0.0.1, ask Yorrel at 10.0.0.2."),
        (3, "Ask Wendle at w@example.org."),
        (4, "Ask Wendle."),
        *((n, "Ask Zybell at +1 555 010 9999.") for n in range(10, 40)),
        *((n, f"Ask at desk {n}.") for n in range(40, 200)),
    ]
    result = {
        row.doc_id: row.text for row in sanitise(documents(spark, rows)).collect()
    }
    assert result[1] == "Ask [REMOVED] at [EMAIL]."
    assert result[2] == "Ask [REMOVED] at [IP], ask [REMOVED] at [IP]."
    assert result[3] == "Ask Wendle at [EMAIL]."
    assert {result[n] for n in range(10, 40)} == {"Ask [REMOVED] at [PHONE]."}
    assert all(result[n] == text for n, text in rows if n == 4 or n >= 40)
