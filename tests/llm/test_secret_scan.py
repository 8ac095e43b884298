"""Tests for secret scanning. All keys, tokens and passwords are dummy values."""

import hashlib
import random
import re
from collections import Counter

from hopboard.llm.queries import secret_findings
from hopboard.llm.secret_scan import BASE_RULES, FORMAT_RULES, BlobLedger, Rule
from tests.expected import read_rows, collect_rows
from tests.llm.corpus import make_documents_df, edge_case_rows, table

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def brute_force_scan(text, whole_matches=False):
    findings = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(findings, key=lambda span: span[1]))


def test_findings_match_brute_force(spark, tmp_path, large_cluster):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "X7" * 3,
        "ab" * 8,
        "0" * 16,
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts += [
        "token=secret: abcdefghi",
        f"é token={'a' * 32}",
        "passwd=12345678 " * 5000,
    ]
    texts += ["token=copied-often"] * 100
    rows = [*enumerate(texts), *edge_case_rows()]
    scanned_df = BlobLedger(spark, str(tmp_path), BASE_RULES).scan(
        make_documents_df(spark, rows)
    )
    assert Counter(collect_rows(scanned_df, "doc_id", "findings")) == Counter(
        (n, brute_force_scan(text)) for n, text in rows
    )


def test_scans_each_blob_once_per_rule_version(spark, tmp_path):
    def make_history_df(*rows):
        return table(spark, rows, path="string", commit="int64", text="string")

    def count_scans_by_rule(ledger):
        return Counter(
            version.split("@")[0]
            for (rules,) in collect_rows(ledger.entries(), "rules")
            for version in rules
        )

    initial_rows = [("a", 1, "pin 1234"), ("a", 2, "clean"), ("copy", 2, "pin 1234")]
    updated_rows = [*initial_rows, ("a", 3, "pin 1234"), ("b", 3, "pin 123456")]
    ledger = BlobLedger(
        spark, str(tmp_path), [Rule("word", "pin"), Rule("pin", "[0-9]{4,}")]
    )
    ledger.update(make_history_df(*initial_rows))
    assert count_scans_by_rule(ledger) == {"word": 2, "pin": 2}
    flagged_df = ledger.scan(make_history_df(*updated_rows)).filter(
        "size(findings) = 2"
    )
    assert sorted(collect_rows(flagged_df, "path", "commit")) == [
        ("a", 1),
        ("a", 3),
        ("b", 3),
        ("copy", 2),
    ]
    assert count_scans_by_rule(ledger) == {"word": 3, "pin": 3}

    strict_ledger = BlobLedger(
        spark, str(tmp_path), [Rule("word", "pin"), Rule("pin", "[0-9]{6,}")]
    )
    assert collect_rows(
        strict_ledger.scan(make_history_df(*updated_rows)).filter("size(findings) = 2"),
        "path",
    ) == [("b",)]
    assert count_scans_by_rule(strict_ledger) == {"word": 3, "pin": 6}
    assert strict_ledger.pending(make_history_df(*updated_rows)).isEmpty()


def test_redacts_every_secret_format_and_preserves_other_text(spark, tmp_path):
    pem_label = "RSA PRIVATE KEY-----"
    secrets = {
        "{}": f"-----BEGIN {pem_label}\nZZZZ\n-----END {pem_label}",
        "a {} b": f"eyJ{'z' * 9}.eyJ{'z' * 9}.{'z' * 16}",
        "({})": "ghp_" + "z" * 36,
        "Bearer {}": "z" * 20,
        "db://user:{}@host": "hunter2",
        '😀 token = "{}" é': "ab" * 20,
    }
    assert len(secrets) > len(FORMAT_RULES)
    docs = make_documents_df(
        spark,
        [
            *((1, template.format(secret)) for template, secret in secrets.items()),
            *edge_case_rows(),
        ],
    )
    expected_df = make_documents_df(
        spark,
        [
            *((1, template.format("<redacted>")) for template in secrets),
            *edge_case_rows(),
        ],
    )
    assert Counter(
        collect_rows(BlobLedger(spark, str(tmp_path)).redact(docs))
    ) == Counter(collect_rows(expected_df))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        BlobLedger(spark, str(tmp_path / "new"))
        .scan(make_documents_df(spark, []))
        .collect()
        == []
    )


def test_sample_corpus_digests_match_brute_force(spark, larger_sample_dir):
    expected = []
    for row in read_rows(larger_sample_dir, "documents"):
        spans = brute_force_scan(row["text"], whole_matches=True)
        serialized_spans, kinds = ",".join(
            ":".join(map(str, span)) for span in spans
        ), [span[0] for span in spans]
        counts = [kinds.count(kind) for kind, *_ in PATTERNS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(collect_rows(secret_findings(spark, larger_sample_dir))) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    spans_by_text = {
        f'😀 Token = "{"ab" * 16}"': "assign:2:43,hex:11:43",
        "secret=AKIA0123456789AB passwd=short": "assign:0:23,access:7:23",
        f"{'0' * 31}api_key:12345678": "hex:0:32,assign:31:47",
        None: "",
    }
    make_documents_df(spark, list(enumerate(spans_by_text))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (n, spans, hashlib.sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(spans_by_text.values())
    ]
    assert (
        sorted(
            collect_rows(
                secret_findings(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
            )
        )
        == expected
    )
