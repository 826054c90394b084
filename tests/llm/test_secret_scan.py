"""Tests for secret scanning. All keys, passwords and digests used here are fake."""

import base64
import hashlib
import random
import re
import string
import uuid

import pyarrow as pa
import pytest

from aislewise.llm.queries import secret_findings
from aislewise.llm.secret_scan import SecretScanner, find_secrets, redacted_text
from tests.llm.corpora import (
    collect_and_validate,
    create_documents_df,
    make_edge_case_rows,
    generate_random_text,
    get_sample_dir,
    read_sample_rows,
)

KEYWORD_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    KEYWORD_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


def known_shapes(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_secret_formats_match_reference_regexes(scanner):
    fragments = ["token", "API_key", "to\u212aen", "=", ": ", "'", " ", "é"]
    fragments += ["AKIA", "QX7Z2B9", "0a1b2c3d"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(3000)]
    actual = [
        [s for s in spans if s[0] != "random"]
        for spans in scanner.scan(pa.array(texts))
    ]
    assert actual == list(map(known_shapes, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_keys_without_a_keyword(scanner):
    rng = random.Random(1)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(18, 60))).decode()
        for _ in range(300)
    ]
    alphabet = string.ascii_letters + string.digits
    keys += ["xyz_" + "".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    detected = [
        scanner.find(f"🙂 use {key}, then") == [("random", 6, 6 + len(key))]
        for key in keys
    ]
    assert sum(detected) >= 0.99 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        str(uuid.UUID(int=random.Random(2).getrandbits(128))),
        hashlib.sha1(b"a").hexdigest().upper(),
        "sha512-" + base64.b64encode(hashlib.sha512(b"a").digest()).decode(),
        "01HV5X3K9QZ7T2M8R4W6YBNCDE",
        "AbstractSingletonProxyFactoryBean2",
        "src/main/java/org/xml/sax/v2",
        "MAX_TCP_RX_BUF_SZ_4096",
        "Donaudampfschifffahrtsgesellschaft",
        "20240131T235959Z-000123",
    ],
)
def test_ignores_digests_identifiers_and_long_words(scanner, harmless):
    assert scanner.find(f"see {harmless} here") == []


def test_detects_and_redacts_secrets_and_preserves_edge_case_rows(spark):
    key = "q8ZkP2xW9vLm4TnB7yRc1JhD"
    filler = generate_random_text(1, 30_000)
    rows = [
        *make_edge_case_rows(),
        (1, f"{filler} 🙂 token = '{'0a1b' * 5}' and {key}"),
    ]
    docs_df = create_documents_df(spark, rows)
    for row in collect_and_validate(
        find_secrets(docs_df).withColumn("clean", redacted_text("*")), rows
    ):
        if row.doc_id == 1:
            assert [secret.kind for secret in row.secrets] == [
                "assign",
                "hex",
                "random",
            ]
            assert row.clean == f"{filler} 🙂 token = '*' and *"
        else:
            assert (row.secrets, row.clean) == ([], row.text)
    assert find_secrets(docs_df.limit(0)).collect() == []


def test_report_counts_and_hashes_match_reference_regexes(spark):
    texts = dict(read_sample_rows("documents", "doc_id", "text", scale="sf0.01"))
    report = secret_findings(spark, get_sample_dir("sf0.01")).collect()
    assert len(report) == len(texts) and any(row.n_assign for row in report)
    for row in report:
        spans = known_shapes(texts[row.doc_id], whole=True)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == rule[0] for span in spans) for rule in SECRET_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_report_assignment_span_starts_at_keyword(spark, tmp_path):
    fragments = [
        "token",
        "PassWd",
        "apiKEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "\n",
        "\x00",
        "🙂",
    ]
    fragments += ["AKIA", "QX7Z2B9", "0a1b2c3d", "a.b/c+d-e_f"]
    rng = random.Random(3)
    texts = ["🙂 Token = 'abcdefghijkl' secret=short", None, ""]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert report[0].spans == "assign:2:23"
    for row, text in zip(report, texts, strict=True):
        spans = known_shapes(text or "", whole=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:4]) == [
            sum(span[0] == rule[0] for span in spans) for rule in SECRET_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
