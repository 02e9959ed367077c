"""Tests for secret scanning and redaction. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from platescore.llm.queries import document_secrets
from platescore.llm.secret_samples import build_labelled_samples
from platescore.llm.secret_scan import MarkovModels, redact_documents, scan_documents
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.support import data_dir, collect_tuples

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
NON_SECRET_STRINGS = """getElementsByClassName AbstractSingletonProxyFactoryBean XMLHttpRequestUpload internationalization
    MAX_CONCURRENT_DOWNLOADS /usr/local/lib/python3/site-packages state-of-the-art-2024 Donaudampfschifffahrt
    4000123412341234 2024-03-15_quarterly_report convertUtf8ToBase64String ------------------------------
    kubernetes-dashboard-v2 WWWWWWWWWWWWWWWWWWWW aaaaaaaaaaaaaaaaaaaah ______________________
    com/questions/12345678/how-to-sort-a-list NullPointerException x86_64-unknown-linux-gnu""".split()


@pytest.fixture(scope="module")
def models(spark) -> MarkovModels:
    return MarkovModels.train(
        build_labelled_samples(
            spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
        )
    )


def find_reference_spans(text: str, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_flagged_strings(spark, models, strings: list[str]) -> list[str]:
    documents_df = make_documents_df(spark, list(enumerate(strings)))
    return [
        row.text
        for row in documents_df.where(models.looks_random(col("text"))).collect()
    ]


def test_pattern_spans_match_reference_regexes(spark, models):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "Passwd",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "🙂é",
    ]
    fragments += ["AKIA", "ABCD1234", "0a1b2c3d4e5f"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + [
        "token=token =abcdefg"
    ]
    for text, row in zip(
        texts,
        scan_documents(
            make_documents_df(spark, list(enumerate(texts))), models
        ).collect(),
        strict=True,
    ):
        assert [
            tuple(span) for span in row.spans if span.kind != "random"
        ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_flags_unseen_random_strings(spark, models, alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 48))) for _ in range(300)]
    assert len(get_flagged_strings(spark, models, keys)) > 0.93 * len(keys)


def test_does_not_flag_unseen_identifiers(spark, models):
    assert get_flagged_strings(spark, models, NON_SECRET_STRINGS) == []


def test_sample_dataset_matches_reference_without_python_udfs(spark):
    input_dir = data_dir("sf0.01")
    texts = dict(
        collect_tuples(
            spark.read.parquet(f"{input_dir}/documents.parquet").select(
                "doc_id", "text"
            )
        )
    )
    scanned_df = document_secrets(spark, input_dir)
    assert not re.search(
        "Python|Arrow|Pandas",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )
    for row in scanned_df.collect():
        spans = find_reference_spans(texts.pop(row.doc_id), whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and bool(
            row.spans
        ) == bool(spans)
    assert not texts


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    cases = [
        ('🙂 Token = "abcdef"', (1, 0, 0), "assign:2:17"),
        ("password: abcde", (0, 0, 0), ""),
        ("secret=" + "a" * 24, (1, 0, 1), "assign:0:31,hex:7:31"),
        ("é api_key:AKIA" + "A" * 16, (1, 1, 0), "assign:2:30,access:10:30"),
        (None, (0, 0, 0), ""),
    ]
    documents_df = make_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, (_, expected_counts, expected_spans) in zip(rows, cases, strict=True):
        assert (row.n_assign, row.n_access, row.n_hex) == expected_counts
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, models):
    digest = hashlib.sha1(b"made up").hexdigest()
    rows = [
        (1, f'🙂 token = "{digest}" é {digest}'),
        (2, "q8Zr2LxW0vKp7Jd4Ys9TbN1m, then password: hunter2!"),
    ]
    assert [
        row.text
        for row in redact_documents(make_documents_df(spark, rows), models).collect()
    ] == [
        '🙂 token = "[REDACTED]" é [REDACTED]',
        "[REDACTED], then password: [REDACTED]!",
    ]


def test_handles_document_with_many_secrets(spark, models):
    documents_df = make_documents_df(spark, [(1, "é token=abcdef " * 20_000)])
    assert scan_documents(documents_df, models).first().spans[-1] == (
        "assign",
        15 * 20_000 - 7,
        15 * 20_000 - 1,
    )
    assert (
        redact_documents(documents_df, models).first().text
        == "é token=[REDACTED] " * 20_000
    )


def test_handles_edge_case_rows(spark, models):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert collect_tuples(scan_documents(documents_df, models)) == [
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert collect_tuples(
        redact_documents(
            documents_df, MarkovModels.train(build_labelled_samples(documents_df))
        )
    ) == collect_tuples(documents_df)
    empty_df = make_documents_df(spark, [])
    assert (
        scan_documents(
            empty_df, MarkovModels.train(build_labelled_samples(empty_df))
        ).collect()
        == []
    )


def test_log_ratios_are_zero_without_valid_samples(spark):
    samples_df = spark.createDataFrame(
        [(None, True), ("", False), ("abc", None)], "sample string, is_random boolean"
    )
    assert set(MarkovModels.train(samples_df).log_ratios) == {0.0}
