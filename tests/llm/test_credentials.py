"""Tests for credential detection. All credentials, accounts and hosts are fake."""

import hashlib
import random
import re

from cohortspark.llm import queries
from cohortspark.llm.credentials import find_credentials
from tests.llm.corpus import make_documents, make_edge_case_texts
from tests.support import assert_same_rows, physical_plan, read_table_rows

ACCESS_ID = "AKIA" + "TEST" * 4
RANDOM_KEY = "Test0Key" * 5
HEX = "0123456789abcdef" * 2

BASELINE_RULES = [
    (
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]

# Maps each input text to the weak matches that must be reported as linked findings.
LINK_CASES = {
    "user = bob": [],
    "pwd: x1!y": [],
    f"see https://docs.example.com/a and {RANDOM_KEY}": [],
    f"commit {HEX} at https://git.example.com": [],
    "😀 user = bob; pwd: x1!y": ["linked_id bob", "linked_secret x1!y"],
    "user = bob\n\npwd: x1!y": [],
    "[one]\nuser = bob\n[two]\npwd: x1!y": [],
    f"{ACCESS_ID}\n{RANDOM_KEY}": [f"linked_secret {RANDOM_KEY}"],
    f"{ACCESS_ID}{' ' * 300}{RANDOM_KEY}": [f"linked_secret {RANDOM_KEY}"],
    f"{RANDOM_KEY}{' ' * 300}{ACCESS_ID}": [f"linked_secret {RANDOM_KEY}"],
    f"{ACCESS_ID}{' ' * 301}{RANDOM_KEY}": [],
    f"{RANDOM_KEY}{' ' * 301}{ACCESS_ID}": [],
    "DB_HOST=db.example.com:5432 password=longenough": [
        "linked_endpoint db.example.com:5432"
    ],
    "postgres://ann:pw@db.example.com/shop": [
        "linked_id ann",
        "linked_secret pw",
        "linked_endpoint db.example.com",
    ],
}


def baseline_findings(text, group=1):
    findings = [
        (match.start(group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, min_length) in enumerate(BASELINE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def test_base_findings_match_python_on_edge_cases(spark):
    rng = random.Random(0)
    pieces = [
        "token",
        "API_KEY",
        "Passwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        HEX,
        ACCESS_ID,
    ]
    fuzz_texts = [(n, "".join(rng.choices(pieces, k=25))) for n in range(1000, 1200)]
    texts = [
        *make_edge_case_texts(),
        *fuzz_texts,
        fuzz_texts[0],
        (None, HEX),
        (1, "token=token: abcdefg"),
    ]
    rows = [
        (
            row.doc_id,
            [
                tuple(finding)
                for finding in row.findings
                if "linked" not in finding.kind
            ],
        )
        for row in find_credentials(make_documents(spark, texts)).collect()
    ]
    assert_same_rows(
        rows, [(doc_id, baseline_findings(text)) for doc_id, text in texts]
    )


def test_weak_matches_require_nearby_counterpart_in_same_scope(spark):
    texts = list(LINK_CASES)
    linked = {}
    for doc_id, findings in find_credentials(
        make_documents(spark, enumerate(texts))
    ).collect():
        text = texts[doc_id]
        linked[text] = [
            f"{kind} {text[start:end]}" for kind, start, end in findings if "_" in kind
        ]
    assert linked == LINK_CASES


def test_reports_all_findings_in_large_credential_dump(spark):
    dump = "".join(f"user=u{n} pwd=p{n}!\n" for n in range(5000))
    (row,) = find_credentials(make_documents(spark, [(1, dump)])).collect()
    assert len(row.findings) == 10_000


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(make_documents(spark, [])).collect() == []


def test_secret_scan_assignment_span_starts_at_key_name(spark, tmp_path):
    # Each case is (text, counts, base spans, linked spans appended after the base spans).
    cases = [
        (None, (0, 0, 0), "", ""),
        ("token=short", (0, 0, 0), "", ""),
        ("😀 PassWord : abcdef!", (1, 0, 0), "assign:2:19", ""),
        (f'{{"api_key": "{HEX}"}}', (1, 0, 1), "assign:2:45,hex:13:45", ""),
        (f"secret={ACCESS_ID}", (1, 1, 0), "assign:0:27,access:7:27", ""),
        (f"{ACCESS_ID}TOKEN=abcdef", (1, 1, 0), "access:0:25,assign:20:32", ""),
        ("token=abcdef user=bob", (1, 0, 0), "assign:0:12", ",linked_id:18:21"),
    ]
    texts = [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, hashlib.sha256(base.encode()).hexdigest(), base + linked)
        for doc_id, (_, counts, base, linked) in enumerate(cases)
    ]
    assert_same_rows(queries.secret_scan(spark, str(tmp_path)), expected)


def test_secret_scan_matches_python_on_sample(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        findings = baseline_findings(row["text"], group=0)
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind, _, _ in BASELINE_RULES
        ]
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    result_df = queries.secret_scan(spark, sample_dir)
    assert not re.search("Python|Arrow|NestedLoop", physical_plan(result_df))
    assert_same_rows(result_df, expected)
