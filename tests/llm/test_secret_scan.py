import hashlib
import random
import re
import string

import pytest

from railgap.llm.queries import secret_spans
from railgap.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    create_documents_df,
    assert_same_rows,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)

# All credentials in this file are fake test values.
SECRET_PATTERN_ROWS = [
    (1, 'é\U0001f600 PassWord\' : "hunter22" and token=short'),
    (2, "api_key=" + "0123456789abcdef" * 2 + " AKIA" + "Z" * 16 + " AKIA" + "Z" * 15),
    (3, "secret=token=abcdef;" + "f" * 23 + " " + "f" * 24),
    (4, "paſſword=abcdefgh toKen=abcdefgh"),
    (5, "token=abc token=abcdef " + generate_text(1, 30_000) + " apikey: last-of-all"),
]


def expected_base_report(doc_id, text):
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = {
        "assign": [
            m.span()
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    sorted_spans = sorted(
        (start, kind_idx, f"{kind}:{start}:{end}")
        for kind_idx, kind in enumerate(spans)
        for start, end in spans[kind]
    )
    return (
        doc_id,
        *map(len, spans.values()),
        hashlib.sha256(",".join(x[2] for x in sorted_spans).encode()).hexdigest(),
    )


def find_novel_secrets(spark, texts):
    rows = scan_secrets(create_documents_df(spark, list(enumerate(texts)))).collect()
    return {
        texts[row.doc_id][finding.start : finding.end]
        for row in rows
        for finding in row.findings
        if finding.kind == "novel"
    }


def test_secret_spans_match_reference_regexes(spark, city, tmp_path):
    rows = SECRET_PATTERN_ROWS + edge_case_rows() + read_sample_rows(city)
    report_df = secret_spans(spark, write_documents(tmp_path, rows))
    assert_same_rows(
        report_df.drop("spans"), [expected_base_report(*row[:2]) for row in rows]
    )
    assert report_df.filter("sha2(spans, 256) != base_sha256").isEmpty()


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [
        (1, 'é\U0001f600 PassWord\' : "hunter22"'),
        (2, "token=" + "f" * 24),
        (3, "f" * 23 + "api_key=abcdef"),
        (4, "password = short"),
    ]
    expected = [
        (1, 1, 0, 0, "assign:3:24"),
        (2, 1, 0, 1, "assign:0:30,hex:6:30"),
        (3, 1, 0, 1, "hex:0:24,assign:23:37"),
        (4, 0, 0, 0, ""),
    ]
    assert_same_rows(
        secret_spans(spark, write_documents(tmp_path, rows)),
        [
            (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
            for *counts, spans in expected
        ],
    )


@pytest.mark.parametrize("context_words", [0, 200])
def test_flags_random_keys_in_sensitive_contexts_as_novel(spark, context_words):
    rng = random.Random(0)
    templates = [
        "Authorization: Bearer {}",
        "signingKey = '{}'",
        "postgres://app:{}@db/main",
        'conf["auth"] => "{}"',
    ]
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=key_length))
        for key_length in (20, 32, 64, 400) * 4
    ]
    context = generate_text(2, context_words)
    texts = [
        f"{context} {templates[i // 4].format(key)} {key} {context}"
        for i, key in enumerate(keys)
    ]
    assert find_novel_secrets(spark, texts) == set(keys)


def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(spark):
    texts = [
        "signing_key = default_connection_settings",
        "auth = YOUR_ACCESS_CREDENTIALS_HERE",
        "cookie: xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
        "zorblatt_quux_frobnicator_v1 = load()\nsession = zorblatt_quux_frobnicator_v2",
        "the build is called q8Zr3LmX0pWv7TbK2nYs",
    ]
    assert find_novel_secrets(spark, texts) == set()
    assert find_novel_secrets(spark, ["session = zorblatt_quux_frobnicator_v2"]) == {
        "zorblatt_quux_frobnicator_v2"
    }
