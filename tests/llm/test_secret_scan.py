"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from drivetrace.llm import jobs
from drivetrace.llm.tables import read_corpus

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_secret_scan(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_span_counts_and_checksums_match_reference(spark, corpus):
    rows = (
        jobs.secret_spans(spark, corpus)
        .join(read_corpus(spark, corpus), "doc_id", "right")
        .collect()
    )
    assert any(row.n_assign for row in rows)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in reference_secret_scan(row.text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
