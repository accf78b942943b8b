"""Secrets in made-up code, configuration and prose. All credentials here are invented for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cdcmart.llm import secret_scan
from cdcmart.llm.common import read_table


def literals(text: str) -> list[str]:
    return [text[s["start"]:s["end"]] for s in secret_scan.secret_spans(text) if s["kind"] == "literal"]


def plain_base(text: str) -> list[str]:
    """The fixed patterns as written down, tried one after another."""
    found = []
    for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.A):
        if len(m[2]) >= 8:
            found.append((m.start(), 0, f"assign:{m.start()}:{m.end()}"))
    for order, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 16), (2, "hex", "[0-9a-f]+", 32)):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [f for _, _, f in sorted(found)]


@pytest.mark.parametrize("text", [
    'db_pass = "Tr0ub4dor&3x"', "DB_PWD=Tr0ub4dor&3x", '{"credentials": "Tr0ub4dor&3x"}', "'privateKey' => 'Tr0ub4dor&3x'",
    'settings["smtp_pwd"] = "Tr0ub4dor&3x"', 'pwd: Optional[str] = "Tr0ub4dor&3x"', "auth_key: Tr0ub4dor&3x  # note", 'client.signingKey := `Tr0ub4dor&3x`'])
def test_literals_of_sensitive_names(text):
    assert literals(text) == ["Tr0ub4dor&3x"]


@pytest.mark.parametrize("text", [
    'K = "Tr0ub4dor&3x"\nclient.password = K', 'A = "Tr0ub4dor&3x"\nB = A\nc = {"pwd": B}', "PART='Tr0ub4dor&3x'\nDB_PWD=${PART}",
    'pwd = LATER\nLATER = "Tr0ub4dor&3x"', 'a = pwd = "Tr0ub4dor&3x"'])
def test_constants_carry_their_literals(text):
    assert literals(text) == ["Tr0ub4dor&3x"]


@pytest.mark.parametrize("text", [
    'title = "Tr0ub4dor&3x"', "pwd = read_password()", 'pwd_hint = "Tr0ub4dor&3x"', 'pwd = "changeme123!"', 'pwd = "${DB_PWD}"', "pwd = user.pwd",
    "He said: the key to it all: patience. Time: 12:30, see http://a.example/x=1", 'K = "Tr0ub4dor&3x"\nK = other()\npwd = K2', 'pwd == "Tr0ub4dor&3x"'])
def test_other_assignments_are_left_alone(text):
    assert literals(text) == []


def test_fixed_patterns_match_a_plain_search():
    rng = random.Random(37)
    parts = ["token", "PassWord", "apikey", "API_KEY", "AKIA", "akia", "0123abcd" * 4, "deadbeef", "ABCD1234EFGH", "=", ":", " ", '"', "'", "é", "😀", "\n", "ſecret", "x"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))
        assert [f"{kind}:{a}:{b}" for a, b, kind in secret_scan.base_spans(text)] == plain_base(text)


def test_odd_rows(spark):
    long = "word " * 200_000 + 'pwd = "Tr0ub4dor&3x"'
    rows = [(1, None, "x"), (2, "", "x"), (3, 'é😀 token = "0123456789"', "x"), (3, 'é😀 token = "0123456789"', "x"), (4, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in secret_scan.find_secrets(docs).collect())
    assert got == [(1, []), (2, []), (3, [("assign", 3, 22)]), (3, [("assign", 3, 22)]), (4, [("literal", len(long) - 13, len(long) - 1)])]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_documents_keep_their_base_spans(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf001, "documents").collect()}
    rows = secret_scan.document_secrets(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain_base(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) | {""}
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in base) for k in ("assign", "access", "hex")]
