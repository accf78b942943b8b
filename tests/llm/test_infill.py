"""Fill-in-middle texts against slicing in plain Python, and their way back."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from cdcmart.llm import infill


def expected(doc_id: int, text: str) -> tuple:
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts() -> list[str | None]:
    rng = random.Random(23)
    letters = "abc \n<>éß中文😀PSM"
    shared = "".join(rng.choice(letters) for _ in range(9000))
    texts = [None, "", "x", "😀", "a <P> b", "ends with <", "<S", shared, shared + "tail", "head" + shared, "é" * 50_000, "a" * 40_000]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    return texts + ["".join(rng.choice(letters) for _ in range(rng.randint(1000, 30_000))) for _ in range(30)]


def test_training_texts_match_plain_slices(spark):
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] * 2, "doc_id long, text string, output string")
    rows = infill.fill_in_middle(docs).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text)
        assert r.back == text
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_every_cut_is_found_from_chunk_counts():
    rng = random.Random(29)
    text = "".join(rng.choice("ab é中😀") for _ in range(20_000))
    counts, lengths = infill.ChunkCounts(limit=5000), [0]
    for letter in text:
        lengths.append(lengths[-1] + len(letter.encode()))
    assert counts.places(text.encode(), lambda n: range(n + 1)) == (len(text), lengths)


def test_equal_passages_share_chunks():
    rng = random.Random(31)
    letters = lambda n: bytes(rng.randrange(97, 123) for _ in range(n))
    passage = letters(100_000)

    def chunks(text: bytes) -> set[bytes]:
        ends = infill.chunk_ends(text)
        return {text[a:b] for a, b in zip([0, *ends], ends)}

    first, second = chunks(letters(777) + passage), chunks(letters(3001) + passage)
    assert sum(map(len, first & second)) > 90_000


def test_hashes_of_all_documents(spark, sf001):
    from cdcmart.llm.common import read_table

    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf001, "documents").collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    rows = infill.document_infills(spark, sf001).collect()
    assert {r.doc_id: (r.output_sha256, r.restored_sha256) for r in rows} == {
        i: (sha(expected(i, t)[-1]), sha(t)) for i, t in texts.items()}
