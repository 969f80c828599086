"""Every password, token and key in this file is fake test data."""

import re
from dataclasses import replace
from hashlib import sha256

import pytest

from beaconframe.llm.reports import secret_findings
from beaconframe.llm.secret_ledger import BASE_RULES, SecretLedger
from beaconframe.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, documents
from tests.support.compare import assert_same_rows, list_data_files

HEX = "0123456789abcdef01234567"
TEXTS = [
    f'🙂é Token = "{HEX}" and {HEX[1:]} and {HEX.upper()}',
    "password=short passwd':  'hunter22' API_KEY:a.b=c-d apikey\t= nothing ſecret=unicode",
    "secret=token =swallowed",
    f"AKIA{'A' * 15} AKIA{'0' * 24}x AKIAAKIA{'B' * 12}",
    " ".join([HEX] * 3000),
]
BASE_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def _reference_findings(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@pytest.fixture
def ledger(spark, base):
    return SecretLedger(spark, base)


def _make_history_df(spark, rows):
    return create_local_df(spark, rows, "path string, revision int, text string")


def test_findings_report_matches_reference_scan(either_path, base):
    rows = [
        document(doc_id, text) for doc_id, text in enumerate(TEXTS + TEXTS[:1] * 20)
    ] + EDGE_CASE_DOCUMENTS
    documents(either_path, rows + rows[:1]).write.parquet(f"{base}/documents.parquet")

    def build_expected_row(doc_id, text, *_):
        findings = _reference_findings(text)
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = [
            sum(finding[0] == kind for finding in findings) for kind in BASE_PATTERNS
        ]
        return doc_id, *counts, sha256(spans.encode()).hexdigest(), spans

    assert build_expected_row(*rows[0])[-1] == "assign:3:36,hex:12:36"
    assert_same_rows(
        secret_findings(either_path, base),
        [build_expected_row(*row) for row in rows + rows[:1]],
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    initial_rows = [
        ("a", 1, TEXTS[0]),
        ("a", 2, "removed"),
        ("copy", 1, TEXTS[0]),
        (None, None, None),
    ]
    ledger.scan(_make_history_df(spark, initial_rows), ["path", "revision"], BASE_RULES)
    initial_files = list_data_files(ledger.path)
    ledger.scan(
        _make_history_df(spark, [*initial_rows, ("a", 3, TEXTS[0])]),
        ["path", "revision"],
        BASE_RULES,
    )
    assert list_data_files(ledger.path) == initial_files

    updated_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], pattern="[0-9a-f]{23,}")]
    findings_df = ledger.scan(
        _make_history_df(spark, [*initial_rows, ("b", 1, "token: abcdef")]),
        ["path", "revision"],
        updated_rules,
    )
    old_versions, new_versions = (
        [rule.version for rule in rules] for rules in (BASE_RULES, updated_rules)
    )
    assert_same_rows(
        ledger.entries().select("rule_versions"),
        [(old_versions,)] * 3 + [(new_versions[2:],)] * 3 + [(new_versions,)],
    )
    shared_findings = [("assign", 3, 36), ("hex", 12, 36), ("hex", 42, 65)]
    expected = [
        ("a", 1, shared_findings),
        ("copy", 1, shared_findings),
        ("a", 2, []),
        (None, None, []),
        ("b", 1, [("assign", 0, 13)]),
    ]
    assert_same_rows(findings_df.drop("blob"), expected)


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, ledger):
    cases = {
        "password = 'abcde'": [],
        "password=abcde 🙂 API_KEY: 'abcdef'": [("assign", 17, 33)],
        f"token=AKIA{'B' * 16}": [("assign", 0, 26), ("access", 6, 26)],
        f"://token:{HEX}@": [
            ("assign", 3, 33),
            ("hex", 9, 33),
            ("url_password", 9, 33),
        ],
    }
    findings_df = ledger.scan(
        _make_history_df(spark, [(text, 1, text) for text in cases]), ["path"]
    )
    assert {row.path: row.findings for row in findings_df.collect()} == cases


def test_cached_value_offsets_are_not_reused_for_whole_match_rule(spark, ledger):
    history_df = _make_history_df(spark, [("a", 1, "token: abcdef")])
    assign_rule = BASE_RULES[0]
    assert ledger.scan(
        history_df, ["path"], [replace(assign_rule, whole_match=False)]
    ).first().findings == [("assign", 7, 13)]
    assert ledger.scan(history_df, ["path"], [assign_rule]).first().findings == [
        ("assign", 0, 13)
    ]


def test_extended_rule_spans_cover_only_the_secret(spark, ledger):
    secrets = {
        "private_key": "MADEUP" * 4 + "\nKEY=",
        "forge_token": "ghp_" + "x" * 36,
        "chat_token": "xoxb-made-up-for-tests",
        "web_token": "eyJmadeupXY.madeupXY.madeupXY",
        "url_password": "m@de".replace("@", "%40"),
    }
    text = (
        "-----BEGIN TEST PRIVATE KEY-----\n{private_key}\n-----END TEST PRIVATE KEY----- {forge_token} "
        "{chat_token} {web_token} https://user:{url_password}@example.com https://example.com:8080/a"
    ).format(**secrets)
    (row,) = ledger.scan(_make_history_df(spark, [("a", 1, text)]), ["path"]).collect()
    assert {
        finding.kind: text[finding.start : finding.end] for finding in row.findings
    } == secrets
    assert row.blob == sha256(text.encode()).hexdigest()


def test_empty_history_writes_no_data_files(spark, ledger):
    assert ledger.scan(_make_history_df(spark, []), ["path"]).collect() == []
    assert not list_data_files(ledger.path)
