"""All credentials in this file are fake test data."""

import random
import re
import string

from docfolio.llm.secret_scan import (
    MIN_NOVELTY,
    compute_novelty,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_rows_equal

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA" + "MADEUP42" * 2
HIGH_ENTROPY_TOKEN = "q7Zr2LxV9cTb4NwK8mJd"


def find_spans_by_regex(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detected_spans_match_python_regex(spark):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "to\N{KELVIN SIGN}en",
        *'=:" \n🙂',
        "0123456789ab",
        "AKIA",
        "MADEUP42" * 2,
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += ["token=token:abcdefg", f"{generate_prose(700_000, 1)} {ACCESS_KEY}"]
    scanned_rows = scan_secrets(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)], clashing="secrets")
    ).collect()
    assert len(scanned_rows) == len(EDGE_CASE_ROWS) + len(texts)
    assert {span.kind for row in scanned_rows for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }
    for row in scanned_rows:
        assert [
            span[:3] for span in row.secrets if span.kind != "novel"
        ] == find_spans_by_regex(row.text or "")


def test_novelty_check_flags_only_high_entropy_strings_in_sensitive_contexts(spark):
    positive_cases = [
        f"signing_key = '{HIGH_ENTROPY_TOKEN}'",
        f"Authorization: Bearer {HIGH_ENTROPY_TOKEN}",
        f"postgres://app:{HIGH_ENTROPY_TOKEN}@example.com/db",
        f"see ghp_{HIGH_ENTROPY_TOKEN} and again ghp_{HIGH_ENTROPY_TOKEN}",
    ]
    negative_cases = [
        f"build {HIGH_ENTROPY_TOKEN}",
        "signing_key = getDefaultApplicationCredentials",
        "ssh_key: YOUR_PRIVATE_PASSPHRASE_HERE",
        "auth = xxxxxxxxxxxxxxxxxxxxxxxx",
        "class ZygomorphicQuokkaWhistle: sort_key = zygomorphic_quokka_whistle",
        "author: Bartholomew-Quigglesworth",
        generate_prose(2_000, 1),
    ]
    spans_by_text = {
        row.text: row.secrets
        for row in scan_secrets(
            documents(spark, enumerate(positive_cases + negative_cases))
        ).collect()
    }
    for text in positive_cases:
        assert spans_by_text[text] and all(
            s.kind == "novel" and text[s.start : s.end].endswith(HIGH_ENTROPY_TOKEN)
            for s in spans_by_text[text]
        )
    assert [text for text in negative_cases if spans_by_text[text]] == []


def test_random_strings_meet_novelty_threshold_across_alphabets_and_lengths():
    rng = random.Random(1)
    for alphabet in (
        string.hexdigits[:16],
        string.ascii_letters + string.digits + "+/",
    ):
        for length in (12, 16, 32, 40, 64, 300):
            scores = [
                compute_novelty(
                    "".join(rng.choices(alphabet, k=length)), generate_prose(300, seed)
                )
                for seed in range(40)
            ]
            assert min(scores) >= MIN_NOVELTY


def test_detects_and_redacts_every_credential_occurrence_in_long_logs(spark):
    # Vary the synthetic log line length so a token's context window cuts through its other occurrences at different offsets.
    rng = random.Random(1)
    line_template = "Authorization: Bearer {}\n"
    lengths_and_counts = [(40, 200), (27, 250), (64, 200), (300, 40), (3_000, 5)]
    token_counts = {
        "".join(rng.choices(string.ascii_letters + string.digits, k=length)): n
        for length, n in lengths_and_counts
    }
    logs_df = documents(
        spark,
        enumerate(line_template.format(token) * n for token, n in token_counts.items()),
    )
    for row, (token, n) in zip(
        scan_secrets(logs_df).orderBy("doc_id").collect(),
        token_counts.items(),
        strict=True,
    ):
        assert [row.text[span.start : span.end] for span in row.secrets] == [token] * n
    assert_rows_equal(
        redact_secrets(logs_df).select("text"),
        [(line_template.format("[SECRET]") * n,) for n in token_counts.values()],
    )


def test_redaction_replaces_only_secrets(spark):
    rows = [
        (1, f'é token = "{"0a" * 16}" and {ACCESS_KEY}.'),
        (2, f"Bearer {HIGH_ENTROPY_TOKEN}"),
        *EDGE_CASE_ROWS,
    ]
    redacted_df = redact_secrets(documents(spark, rows, clashing="secrets"))
    expected = [
        (1, 'é token = "[SECRET]" and [SECRET].'),
        (2, "Bearer [SECRET]"),
        *EDGE_CASE_ROWS,
    ]
    assert_rows_equal(redacted_df, [(*row, "extra") for row in expected])
    assert scan_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )
