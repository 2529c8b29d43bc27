"""Every credential, host and account here is made up for the tests, and opens nothing."""

import random

from logmill.llm.queries import summarise_document_secrets
from logmill.llm.secret_scan import find_secrets
from tests.comparison import to_multiset
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, write_dataset, documents

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "madeUp/0" * 5
HEX = "0123456789abcdef" * 2


def collect_findings(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = (
        find_secrets(documents(spark, enumerate(texts)))
        .orderBy("start", "kind")
        .collect()
    )
    return [
        [(row.kind, text[row.start : row.end]) for row in rows if row.doc_id == doc_id]
        for doc_id, text in enumerate(texts)
    ]


def test_high_confidence_findings_match_python_regex_reference(spark, tmp_path, texts):
    rng = random.Random(5)
    keywords = ["token", "PassWord=", "api_key: ", "ſecret="]
    fragments = [*"=: \"'\n😀é-", *keywords, "AKIA", ACCESS_ID, HEX, "abcd"]
    fuzzed_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    rows = list(enumerate([*texts.values(), *fuzzed_texts, "token=token: abcdefghij"]))

    def get_expected_summary(text: str | None) -> tuple:
        spans = brute_force.find_high_confidence_secrets(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, brute_force.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans)
        )

    summaries = summarise_document_secrets(
        spark, write_dataset(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert to_multiset(row[:5] for row in summaries) == to_multiset(
        (n, *get_expected_summary(text)) for n, text in rows
    )
    for row in summaries:
        high_confidence_spans = [
            s
            for s in row.spans.split(",")
            if s.startswith(("assign:", "access:", "hex:"))
        ]
        assert brute_force.sha256(",".join(high_confidence_spans)) == row.base_sha256


def test_assignment_span_covers_full_match(spark, tmp_path):
    rows = enumerate(
        [f'😀 Token = "{HEX}"', f"api_key:{ACCESS_ID}", "password = 1234567"]
    )
    summary_df = summarise_document_secrets(
        spark, write_dataset(tmp_path, documents=documents(spark, rows))
    )
    expected_spans = ["assign:2:43,hex:11:43", "assign:0:28,access:8:28", ""]
    expected = [
        (n, brute_force.sha256(spans), spans) for n, spans in enumerate(expected_spans)
    ]
    assert to_multiset(
        summary_df.select("doc_id", "base_sha256", "spans")
    ) == to_multiset(expected)


def test_reports_low_confidence_findings_near_a_complementary_finding(spark):
    texts = [
        f"😀 {ACCESS_ID}\n{RANDOM_KEY}",
        "postgres://app:pw12@db.example:5432/logs",
        "host=db.example user: app pwd='x!y2'",
        f"curl https://api.example -H token={HEX}",
    ]
    assert collect_findings(spark, texts) == [
        [("access", ACCESS_ID), ("random_key", RANDOM_KEY)],
        [("url_password", "pw12"), ("url", "db.example:5432")],
        [("host", "db.example"), ("account", "app"), ("passphrase", "x!y2")],
        [("url", "api.example"), ("assign", HEX), ("hex", HEX)],
    ]


def test_ignores_low_confidence_findings_without_a_complementary_finding_in_scope(
    spark,
):
    texts = [
        RANDOM_KEY,
        f"{RANDOM_KEY} pwd=abcd",
        "see https://example.org and ask user: someone",
        f"user=app\n \n{RANDOM_KEY}",
        f"user=app{' ' * 201}{RANDOM_KEY}",
        f"user=app{' ' * 200}{RANDOM_KEY}",
    ]
    assert collect_findings(spark, texts) == [[]] * 5 + [
        [("account", "app"), ("random_key", RANDOM_KEY)]
    ]


def test_links_all_findings_in_large_credential_dump(spark):
    credential_dump = f"{ACCESS_ID} {RANDOM_KEY}\n" * 3_000
    findings_df = find_secrets(documents(spark, [(1, credential_dump)]))
    assert to_multiset(findings_df.filter("linked").select("kind")) == {
        ("access",): 3_000,
        ("random_key",): 3_000,
    }


def test_reports_spans_per_row_with_duplicate_rows_and_ids(spark, tmp_path):
    rows = [
        (None, HEX),
        *[(1, f" {HEX} {HEX}")] * 2,
        *[(1, text) for text in EDGE_CASE_TEXTS[:3]],
    ]
    docs = documents(spark, rows)
    summary_df = summarise_document_secrets(
        spark, write_dataset(tmp_path / "odd", documents=docs)
    )
    assert to_multiset(summary_df.select("doc_id", "spans")) == {
        (None, "hex:0:32"): 1,
        (1, "hex:1:33,hex:34:66"): 2,
        (1, ""): 3,
    }
    assert summarise_document_secrets(
        spark, write_dataset(tmp_path / "none", documents=docs.limit(0))
    ).isEmpty()
