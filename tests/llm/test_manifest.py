"""Merkle manifests against trees built in plain Python."""

from __future__ import annotations

import hashlib
import zlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cdcmart.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, pos string, path string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, extra: int = 0) -> str:
    n_chars = None if row.n_chars is None else row.n_chars + extra
    values = [row.doc_id, row.source, row.lang, n_chars, row.text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for each leaf, the joined hashes before and after it per level."""
    nodes, paths, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for k, own in enumerate(at):
            first = own - own % fanout
            paths[k].append(("".join(nodes[first:own]), "".join(nodes[own + 1:first + fanout])))
            at[k] = own // fanout
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def proofs(rows, fanout: int) -> dict:
    """doc_id -> (leaf, subroot, root, path) of made-up rows with distinct ids."""
    order = lambda r: (r.lang is not None, (r.lang or "").encode(), r.doc_id)
    groups = [list(g) for _, g in groupby(sorted(rows, key=order), key=lambda r: order(r)[:2])]
    trees = [tree([leaf(r) for r in g], fanout) for g in groups]
    root, upper = tree([t[0] for t in trees], fanout)
    return {r.doc_id: (leaf(r), subroot, root, path + above)
            for g, (subroot, paths), above in zip(groups, trees, upper) for r, path in zip(g, paths)}


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: languages of 1 to 300 rows, nulls, empty and long texts, clashing columns."""
    langs = ["en"] * 300 + ["de"] * 17 + [None] * 16 + ["", "é", "zz", "zz"]
    texts = [None, "", "short", "é😀" * 3000, "1:a"]
    rows = [((i * 7919) % 1009, texts[i % 5], lang, [None, "web", ""][i % 3], None if i % 11 == 0 else i, "t", "p", "x")
            for i, lang in enumerate(langs)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("fanout", [2, 3])
def test_paths_match_a_plain_tree(docs, fanout):
    rows = docs.select("doc_id", "lang", manifest.leaf_hash(*map(F.col, manifest.FIELDS)).alias("hash"))
    got = manifest.manifest(rows, "lang", ["doc_id"], fanout)
    got = got.withColumn("back", manifest.folded(F.col("hash"), F.col("path"))).collect()
    expected = proofs(docs.collect(), fanout)
    assert {r.doc_id: (r.hash, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got} == expected
    assert all(r.back == r.root for r in got)


def test_changed_documents_fail(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected, originals = proofs(docs.collect(), 2), {r.doc_id: r for r in docs.collect()}
    rows = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert len(rows) == len(originals)
    for r in rows:
        own, subroot, root, path = expected[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (own, subroot, root)
        assert r.proof_sha256 == digest(*[before + after for before, after in path])
        changed = zlib.crc32(str(r.doc_id).encode()) % 7 == 0
        back = leaf(originals[r.doc_id], extra=changed)
        for before, after in path:
            back = digest(before, back, after)
        assert r.folded_root == back
        assert r.verified == (not changed or originals[r.doc_id].n_chars is None)
    assert {r.verified for r in rows} == {True, False}


def test_single_repeated_and_missing_rows(spark, docs, tmp_path):
    one = docs.limit(1)
    rows = lambda d: manifest.manifest(d.select("doc_id", "lang", F.lit("ab").alias("hash")), "lang", ["doc_id"])
    assert [(r.subroot, r.root, r.path) for r in rows(one).collect()] == [("ab", "ab", [])]
    assert rows(docs.limit(0)).count() == 0
    twice = rows(one.union(one)).collect()
    assert {r.root for r in twice} == {digest("ab", "ab")} and len(twice) == 2
