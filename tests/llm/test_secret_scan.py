"""The secret scan against patterns and entropies computed the plain way.

All secrets are made up for the tests.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from math import log2

import pytest

from surgelens.llm import secret_scan
from surgelens.llm.secret_scan import WINDOW, find_secrets, random_spans

pick = random.Random(8)
BASE64 = string.ascii_letters + string.digits + "+/"
token = lambda chars, n: "".join(pick.choices(chars, k=n))

TEXTS = [
    f'héé password = "{token(BASE64, 24)}" rest',
    "token=short secret: 'longenough' API_KEY:abcd.efgh== apikey=",
    "token=token:abcdefgh",
    f"AKIA{token(string.ascii_uppercase, 11)} AKIA{token(string.ascii_uppercase, 12)} xAKIAAKIA{token(string.digits, 12)}",
    f"{'0a' * 15} {'0a' * 16} {token('0123456789abcdef', 200)}",
    "ſecret = abcdefghijkl toKen = abcdefghijkl",
    f"key {token(BASE64, 44)} and {token(BASE64, 19)}",
    "Donaudampfschifffahrtsgesellschaft /2024/05/some-article-title-here/index 6fa459ea-ee8a-3ca4-894e-db77e160355e",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/ 0123456789abcdef0123456789ABCDEF",
    "1234567890123456789012345678901234567890",
    "",
    None,
    " ".join(f"word{i}" for i in range(200_000)) + " " + token(BASE64, 60),
]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Every match of each form in turn; those too short are dropped."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(["assign", "access", "hex"][kind], start, end) for start, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string").repartition(3)
    return find_secrets(docs).collect()


def test_known_forms(found):
    assert len(found) == len(TEXTS) + 1
    for row in found:
        assert [tuple(s) for s in row.secrets if s.kind != "entropy"] == base_spans(row.text or "")


def test_random_strings_are_found_and_harmless_ones_are_not(found):
    spans = {r.doc_id: [r.text[s.start : s.end] for s in r.secrets if s.kind == "entropy"] for r in found}
    assert spans[6] and len(spans[6][0]) > 35
    assert spans[12] and len(spans[12][0]) > 50
    assert sum(map(len, spans[4])) > 180
    for harmless in (7, 8, 9, 10, 11):
        assert spans[harmless] == []


def test_no_documents(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_allowed_strings_are_the_callers_choice(spark):
    docs = spark.createDataFrame([(1, f"build-{'x7Kq9ZpL2mVt4RwB8nCy' * 2}")], "doc_id long, text string")
    assert [s.kind for s in find_secrets(docs).first().secrets] == ["entropy"]
    assert find_secrets(docs, ["build-.*"]).first().secrets == []
    assert find_secrets(docs, []).first().secrets


def test_sliding_counts_give_each_windows_entropy():
    texts = [token("ab", 90), token(BASE64, 90), token("aaaaabcdefgh0123456789", 300), "a" * WINDOW, "a" * (WINDOW - 1), ""]
    for text in texts:
        for least in (0.5, 2.9, 3.7, 4.0):
            covered = set()
            for at in range(len(text) - WINDOW + 1):
                shares = [n / WINDOW for n in Counter(text[at : at + WINDOW]).values()]
                if -sum(p * log2(p) for p in shares) >= least - 1e-9:
                    covered |= set(range(at, at + WINDOW))
            spans = random_spans(text, least - 1e-9)
            assert covered == {i for a, b in spans for i in range(a, b)}
            assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_every_finding_lies_in_a_text_that_the_first_look_keeps():
    for text in filter(None, TEXTS):
        if secret_scan.secret_spans(text, re.compile("(?!)")):
            assert re.search(secret_scan.SUSPECT, text)
