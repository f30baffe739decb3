"""Tests for secret detection and redaction. All credentials are fake."""

import random
import re

import pytest

from shoptrail.llm.secret_scan import find_secrets, redact_secrets, with_spans
from tests.llm.support import table
from tests.support import assert_rows_equal

SOURCE_DOCUMENTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def reference_spans(text: str) -> list[tuple]:
    matches = [
        ("assign", match) for match in ASSIGNMENT.finditer(text) if len(match[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_spans_match_reference_scan(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key'",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é",
        "\U0001f511",
    ]
    fragments += [
        "AKIA",
        "Q7" * 4,
        "0a1b2c3d4e5f",
        "12345678",
        "secret=",
        "token=",
        "abc",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    texts += [
        "token=token: abcdefg",
        "é token=abcdef " * 3000 + "x " * 200_000 + "f" * 24,
    ]
    rows = [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    rows += [
        *rows[:50],
        (None, "a", "apikey:123456"),
        (0, "a", " apikey:123456"),
        (-1, "a", None),
    ]
    docs = table(spark, rows, SOURCE_DOCUMENTS_SCHEMA)

    actual = with_spans(docs, find_secrets(docs)).collect()
    assert len(actual) == len(rows)
    assert {span.kind for row in actual for span in row.spans} >= {
        "assign",
        "access",
        "hex",
    }
    for row in actual:
        spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != "owned"
        ]
        assert spans == reference_spans(row.text or "")


@pytest.mark.usefixtures("as_if_large")
def test_ownership_separates_examples_from_live_credentials(spark):
    unique_token = "q7Zk2Lm9Xw4Rt8Bn3Vc6Yh1Jd"
    shared_token = "m3Np8Qr1St6Uv9Wx2Yz5Ab7Cd"
    rows = [
        (doc_id, f"owner{doc_id % 3}", f"token=tutorial {shared_token}")
        for doc_id in range(5)
    ]
    rows += [(doc_id, "busy", "secret=only.mine") for doc_id in range(10, 16)]
    rows += [(20, None, f"{unique_token} InternationalizationRules2")] * 5
    rows += [
        (21, "x", "password=your_password"),
        (22, "x", f"token={unique_token[::-1]}"),
    ]
    findings = find_secrets(table(spark, rows, SOURCE_DOCUMENTS_SCHEMA))

    expected = [(doc_id, "assign", 5, 3, "example") for doc_id in range(5)]
    expected += [(doc_id, "assign", 6, 1, "live") for doc_id in range(10, 16)]
    expected += [(20, "owned", 1, 1, "live"), (21, "assign", 1, 1, "example")]
    expected += [(22, "assign", 1, 1, "live")]
    assert_rows_equal(
        findings.select("doc_id", "kind", "repositories", "owners", "verdict"), expected
    )


def test_redacts_only_live_secret_values(spark):
    digest = "0123456789abcdef" * 2
    access_key = "AKIA" + "Q7" * 8
    cases = {
        f'é token = "{digest}" \U0001f511 {access_key}': 'é token = "[SECRET]" \U0001f511 [SECRET]',
        f"{digest}, secret=x{digest}x{digest}y!": "[SECRET], secret=[SECRET]!",
        "password=changeme": "password=changeme",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    docs = table(spark, [(1, "a", text) for text in cases] * 2, SOURCE_DOCUMENTS_SCHEMA)
    redacted = redact_secrets(docs, find_secrets(docs))
    assert redacted.columns == docs.columns
    assert_rows_equal(
        redacted.select("text", "hex"), [(text, 7) for text in cases.values()] * 2
    )


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], SOURCE_DOCUMENTS_SCHEMA)
    assert with_spans(docs, find_secrets(docs)).collect() == []
