"""All credentials in this file are fake test values."""

import random
import re
from collections import Counter
from hashlib import sha256

from holdfast.llm import shuffles
from holdfast.llm.queries import secret_findings
from holdfast.llm.secret_scan import OwnershipConfig, redact_secrets, scan_secrets
from holdfast.sources.tables import create_small_df, table_path
from tests.llm.samples import (
    row_multiset,
    make_corpus_df,
    edge_case_documents,
    read_sample_documents,
)

HEX = "0123456789abcdef77"
ACCESS = "AKIA" + "B2C3D4E5F6G7H8"
OPAQUE = "aB3dE5gH7jK9mN1pQ2sT4vW6yZ8"

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_base_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            BASE_SECRET_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    counts = Counter(rule_index for _, rule_index, _, _ in spans)
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_reference_regex_scan(spark, tmp_path, tiny_data_dir):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "secret",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
    ]
    fragments += ["é👩", "AKIA", ACCESS, HEX, HEX[:15], "short", OPAQUE]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(100)]
    texts += ["token=secret: abcdefghijklmnop", f"é{HEX} " * 5000, "f" * 100_000]
    texts += [text for _, text in read_sample_documents(tiny_data_dir)]
    documents = [
        *edge_case_documents(),
        *enumerate(texts, 20),
        (None, HEX),
        (8, ACCESS),
        (8, ACCESS),
    ]
    make_corpus_df(spark, documents).write.parquet(
        table_path(str(tmp_path), "documents")
    )

    findings_df = secret_findings(spark, str(tmp_path))
    assert row_multiset(
        findings_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    ) == Counter(reference_base_scan(*document) for document in documents)


def test_ownership_separates_examples_from_live_secrets(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "MAX_BROADCAST_BYTES", 0)
    example_text = f"{ACCESS} {OPAQUE[::-1]}"
    rows = [(0, example_text, f"team{i % 4}", f"repo{i}") for i in range(12)]
    rows += [(1, HEX, "team0", f"repo{i}") for i in range(12)]
    rows += [(2, "password=changeme-changeme", None, None), (3, OPAQUE, "team1", None)]
    rows += [(4, "db://ann:hunter2-x9q@host", "team2", "repo1")]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, team string, repo string"
    )

    findings_df = scan_secrets(docs_df, OwnershipConfig("team", "repo")).selectExpr(
        "doc_id", "inline(findings)"
    )
    assert row_multiset(
        findings_df, "doc_id", "kind", "n_owners", "n_repositories", "verdict"
    ) == {
        (0, "access", 4, 12, "example"): 12,
        (1, "hex", 1, 12, "live"): 12,
        (2, "assign", 1, 1, "placeholder"): 1,
        (3, "opaque", 1, 1, "live"): 1,
        (4, "url_password", 1, 1, "live"): 1,
    }


def test_redacts_only_live_secrets(spark):
    redactions = {
        f"é👩 token = '{HEX}' and {ACCESS}": "é👩 [REDACTED]' and [REDACTED]",
        f"{HEX}{ACCESS} ü": "[REDACTED] ü",
        f"{HEX} " * 2000: "[REDACTED] " * 2000,
        "secret: 0000000000000000": "secret: 0000000000000000",
    }
    ids = [None, 8, 8, 20]
    docs_df = make_corpus_df(
        spark, [*edge_case_documents(), *zip(ids, redactions), *zip(ids, redactions)]
    )
    expected = [
        *edge_case_documents(),
        *zip(ids, redactions.values()),
        *zip(ids, redactions.values()),
    ]
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert row_multiset(redacted_df, "*") == row_multiset(
        make_corpus_df(spark, expected), "*"
    )


def test_empty_input_returns_no_findings(spark):
    assert scan_secrets(make_corpus_df(spark, [])).isEmpty()
