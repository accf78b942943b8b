"""The corpus operators on small made-up rows, odd ones included, and on the sample corpus."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cdcmart.llm import (bpe, fingerprints, language, packing, quality, sharding, similarity_join, tokens, toxicity,
                         training_order, url_filter)
from cdcmart.llm.common import read_table

SCHEMA = "doc_id long, text string, lang string, source string, shard string, n_words string, row string"
RANKS = tokens.tokenizer_file("byte_bpe_50k.tiktoken")


def word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: null, empty, blank, one word, very long, repeated, page breaks and clashing columns."""
    rng = random.Random(3)
    long = " ".join(word(rng) for _ in range(20_000))
    texts = [None, "", " \n\t", "one", "the same words here again", "the same words here again", long, long + " end", "é😀 中文",
             "x" * 3000, "a\nb\na\nb", "f\nf", "\x0c\n\x0c\na", "a  b   c \n d"]
    rows = [(i, t, "en", ["hot", None, "", "b"][i % 4], "s", "n", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] + [(None, "no id", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_places_every_token_once(odd, empty):
    rows = packing.pack(odd, RANKS, sequence=64, window=256).collect()
    ids = tokens.rank_encoder(RANKS)
    texts = Counter((r.doc_id, r.text or "") for r in odd.collect())
    expected = Counter()
    for (doc, text), n in texts.items():
        expected[doc] += n * (len(ids(text)) // 4 + 1)
    got = Counter()
    spans: dict[int, list] = {}
    for r in rows:
        got[r.doc_id] += r.length
        assert len(r.ids) == 4 * r.length
        spans.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == expected
    for number, own in spans.items():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at == 64 or number == max(spans)
    assert packing.pack(empty, RANKS).count() == 0


def test_packing_follows_the_given_mixture(spark):
    docs = spark.createDataFrame([(i, "word " * 60, "a" if i % 4 else "b") for i in range(400)], "doc_id long, text string, source string")
    rows = packing.pack(docs, RANKS, weights={"a": 1, "b": 1}, sequence=64, window=2048).where("window <= 2").collect()
    share = Counter()
    for r in rows:
        share[r.source] += r.length
    assert abs(share["a"] - share["b"]) <= 2 * 64


def test_sequences_are_padded(spark, odd):
    rows = packing.sequences(packing.pack(odd, RANKS, sequence=64, window=256), 64).collect()
    assert all(len(r.ids) == (4 * r.length if r.length & (r.length - 1) == 0 else 256) for r in rows)


def test_shards_have_exact_sizes_and_gapless_slots(odd, empty):
    rows = sharding.shuffle_into_shards(odd, 4).collect()
    assert len(rows) == odd.count()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert Counter(r.text for r in rows) == Counter(r.text for r in odd.collect())
    assert sharding.shuffle_into_shards(empty, 4).count() == 0


def test_drawn_counts_follow_a_uniform_shuffle():
    rng, room = np.random.default_rng(1), np.array([30, 20, 10])
    counts = np.array([sharding.draw(rng, room, 12) for _ in range(4000)])
    assert (counts.sum(1) == 12).all() and (counts <= room).all()
    assert np.allclose(counts.mean(0), [6, 4, 2], atol=0.15)
    spread = [12 * p * (1 - p) * 48 / 59 for p in (1 / 2, 1 / 3, 1 / 6)]
    assert np.allclose(counts.var(0), spread, rtol=0.15)


def test_quality_measures_match_brute_force(odd, empty):
    pattern = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality.measured(odd).collect():
        text = r.text or ""
        words = pattern.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {k + i for k, w in enumerate(windows) if counts[w] > 1 for i in range(3)}
        lines = [x for x in text.split("\n") if pattern.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
    assert quality.ledger(empty).count() == 0
    assert {r.kept for r in quality.ablation(quality.ledger(empty)).collect()} == {0}


def test_ablation_counts_what_a_policy_keeps_without_a_rule(odd):
    rows = quality.ledger(odd)
    kept = {(r.policy, r.without): r.kept for r in quality.ablation(rows).collect()}
    assert kept["v1", None] == rows.where("n_words >= 50 AND 100 * n_repeat_words <= 50 * n_words").count()
    assert kept["v1", "few_words"] == rows.where("100 * n_repeat_words <= 50 * n_words").count()


def test_bpe_equals_the_reference_library_and_round_trips():
    own, encode = bpe.vocabulary(RANKS)
    library = tiktoken.Encoding("test", pat_str=tokens.SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["", " ", "a  b", "x\n \ny", "don't", "<|endoftext|>", "ab" * 2000, "".join(rng.choice("abetin") for _ in range(3000))]
    texts += ["".join(rng.choice([" ", "\n", "\t", "a", "the", "'s", "1", "é", "-", "　"]) for _ in range(50)) for _ in range(500)]
    for text, ids in zip(texts, encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_url_verdicts_spread_over_links(spark):
    pages = spark.createDataFrame([
        (1, "http://a.org/fr/x", '<a href="http://good.com/1">'), (2, "http://good.com/1", ""), (3, "http://spam.net/", ""),
        (4, "http://feeder.com/x", '<a href="http://spam.net/a">'), (5, None, None), (6, "nope", ""), (7, "HTTP://X.COM?x", "")],
        "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judged(pages).collect()}
    assert got == {1: ("a.org", "org/fr/", "allow"), 2: ("good.com", None, "allow"), 3: ("spam.net", "net/", "block"),
                   4: ("feeder.com", None, "block"), 5: ("", None, "allow"), 6: ("", None, "allow"), 7: ("x.com", None, "allow")}
    assert url_filter.judged(pages.limit(0)).count() == 0


def test_fingerprints_estimate_likeness(odd, empty):
    rng = random.Random(7)
    words = [word(rng) for _ in range(800)]
    texts = [" ".join(words), " ".join(words[:400] + [word(rng) for _ in range(400)])]
    a, b = (fingerprints.shingles([t.encode()])[0] for t in texts)
    exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs(fingerprints.likeness(fingerprints.sketch(a), fingerprints.sketch(b)) - exact) < 0.1
    rows = fingerprints.edited_fingerprints(odd).collect()
    assert len(rows) == odd.count() and all(0 <= r.near_next <= 1 for r in rows)
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_toxicity_folds_disguises_and_spares_phrases(spark, empty):
    # Made-up insults and sentences for the test.
    lexicon = toxicity.Lexicon({" idiot ": 5.0, " trash ": 5.0}, 0.05)
    texts = ["you IDIOT", "you 1d10t", "you іdiоt", "the trash can is full", "a fine day", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", toxicity.toxicity(F.col("text"), lexicon).alias("s")).collect()
    assert [r.s >= toxicity.THRESHOLD for r in rows] == [True, True, True, False, False, False, False]
    assert not toxicity.learn(empty.selectExpr("text", "0 AS toxic")).weights


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    caught = sum(r.predicted for r in rows if r.toxic)
    assert caught >= 0.85 * sum(r.toxic for r in rows)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.02 * len(rows)


def test_language_on_held_out_documents(spark, sf01):
    rows = language.document_languages(spark, sf01).where("held_out").join(read_table(spark, sf01, "documents"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_language_spans_and_odd_texts(spark, sf01, empty):
    docs = read_table(spark, sf01, "documents")
    model = language.learn(docs)
    english, german = (docs.where(f"lang = '{x}' AND n_chars BETWEEN 500 AND 900").first().text for x in ("en", "de"))
    found = model.spans([english + " " + german, "", "12 34", "中文"])
    assert [s["language"] for s in found[0]["spans"]] == ["en", "de"]
    assert [f["language"] for f in found[1:]] == ["und"] * 3
    assert language.learn(empty).spans(["text"])[0]["language"] == "und"


def test_only_texts_without_letters_have_no_language(spark, tmp_path):
    # Made-up documents; no labelled one is in Greek or Chinese letters.
    texts = {100: "καλημέρα κόσμε", 101: "中文", 102: "12 34", 103: "", 104: None}
    rows = [(i, ["the cat and the dog", "der Hund und die Katze"][i % 2], ["en", "de"][i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in texts.items()], "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.document_languages(spark, str(tmp_path)).collect()}
    assert all(got[i][0] in ("en", "de") and got[i][1] == 0 for i in (100, 101))
    assert all(got[i] == ("und", 0) for i in (102, 103, 104))
    assert {r.doc_id for r in language.recognised(spark, docs, str(tmp_path)).collect()} == set(range(40))


def test_rare_languages_are_learned_from_large_tables(spark):
    # Made-up languages of random letters: many with one document, one frequent, one with copies of a single text.
    rng = random.Random(17)
    rare = {f"rare{k}": " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(40)) for k in range(130)}
    rows = [(t, x) for x, t in rare.items()] + [(word(rng), "common") for _ in range(3000)] + [("same text", "copies")] * 100
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"), sample_rows=20)
    assert model.languages == sorted([*rare, "common", "copies"])
    assert [s["language"] for s in model.spans(list(rare.values()))] == list(rare)


def test_feistel_is_a_permutation():
    for size in (1, 2, 17, 1000):
        assert sorted(training_order.feistel(np.arange(size), size, 5).tolist()) == list(range(size))


def test_training_order_round_trips(odd, empty, tmp_path):
    sequences = training_order.token_sequences(odd, RANKS, 1024)
    rows = training_order.write_in_order(sequences, 3, str(tmp_path), 4, key=1).collect()
    files = {int(p.name[6:11]): training_order.read_shard(str(p)) for p in tmp_path.glob("shard-*.bin")}
    ids = tokens.rank_encoder(RANKS)
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for doc in (3, 6, 8):
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        got = np.concatenate([files[r.shard][r.record][r.offset:r.offset + r.length] for r in own])
        assert got.tolist() == [*np.frombuffer(ids(texts[doc]), "<u4").tolist(), 0]
    assert {r.slot for r in rows} == set(range(sum(map(len, files.values()))))
    assert training_order.write_in_order(training_order.token_sequences(empty, RANKS), 1, str(tmp_path / "none"), 4).count() == 0


def jaccard(a: str, b: str) -> float:
    x, y = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := t.split()) else set() for t in (a, b))
    return len(x & y) / len(x | y) if x and y else 0.0


def test_texts_that_contain_each_other_meet_at_full_depth():
    rng, runs, pairs = np.random.default_rng(13), similarity_join.runs_needed(similarity_join.RECALL), 10_000
    met = 0
    for _ in range(pairs):
        long = rng.integers(0, 2**64, 100, np.uint64)
        a, b = (set(similarity_join.paths(x, 0.8, runs)[-1][1].tolist()) for x in (long, long[:80]))
        met += not a.isdisjoint(b)
    assert met >= (similarity_join.RECALL - 0.003) * pairs


def test_similarity_join_matches_brute_force(spark, odd, empty):
    rng = random.Random(11)
    base = [word(rng) for _ in range(300)]
    texts = []
    for k in range(300):  # a dense group, larger than a node that is compared at once
        own = list(base)
        for _ in range(k % 4):
            own[rng.randrange(300)] = word(rng)
        texts.append(" ".join(own))
    texts += [" ".join(base[:60] + [word(rng) for _ in range(200)]) for _ in range(40)] + ["", "short one", "short one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = Counter()
    for (i, a), (j, b) in combinations(enumerate(texts), 2):
        if jaccard(a, b) >= 0.8:
            expected[i] += 1
            expected[j] += 1
    rows = {r.doc_id: r for r in similarity_join.similar_texts(docs).collect()}
    assert sum(r.links for r in rows.values()) >= 0.98 * sum(expected.values())
    assert all(rows[i].links <= expected[i] for i in rows)
    assert {rows[i].class_id for i in range(300)} == {0} and rows[342].class_id == 341
    assert all(rows[i].class_id == i for i in range(300, 341))
    assert similarity_join.one_per_class(spark, docs, "").count() == 43
    assert similarity_join.similar_texts(empty).count() == 0
    kept = similarity_join.one_per_class(spark, odd, "")
    assert kept.columns == odd.columns
    assert Counter(r.text for r in kept.collect())["the same words here again"] == 1


def test_pipeline_runs_over_odd_tables(spark, odd_dir):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, odd_dir)
    assert 0 < rows.select("doc_id").distinct().count() < 1000


def test_large_draws_follow_the_exact_law():
    rng = np.random.default_rng(19)
    # A small population against the library's own generator, then one of 10^12 rows against its moments.
    own = np.bincount([sharding.hypergeometric(rng, 12, 20, 9) for _ in range(40_000)], minlength=10) / 40_000
    theirs = np.bincount(rng.hypergeometric(12, 20, 9, 400_000), minlength=10) / 400_000
    assert np.abs(own - theirs).max() < 0.01
    large = np.array([sharding.hypergeometric(rng, 10**11, 9 * 10**11, 3) for _ in range(20_000)])
    assert np.allclose(np.bincount(large, minlength=4) / 20_000, [0.729, 0.243, 0.027, 0.001], atol=0.012)
    wide = np.array([sharding.hypergeometric(rng, 10**11, 9 * 10**11, 10**6) for _ in range(3000)])
    assert abs(wide.mean() - 10**5) < 25 and abs(wide.std() - 300) < 15
    assert (sharding.draw(rng, np.array([10**12, 5, 0]), 10**12 + 5) == [10**12, 5, 0]).all()


def test_packed_ids_equal_the_tokenizer_file(spark):
    from tokenizers import Tokenizer

    texts = ["a<|endoftext|>b", "<|endoftext|>", " <|endoftext|> \n", "<|endoftext", "plain words", ""]
    library = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got: dict[int, dict] = {}
    for r in packing.pack(docs, RANKS, sequence=4, window=64).collect():
        got.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        at = 0
        for start, ids in sorted(got[i].items()):
            assert start == at
            at += len(ids)
        assert [x for _, ids in sorted(got[i].items()) for x in ids] == [*library.encode(text, add_special_tokens=False).ids, 0]


def test_token_caches_are_bounded_by_bytes():
    rng = random.Random(43)
    known = tokens.Known(limit=1_000_000)
    for _ in range(50):
        texts = {"".join(rng.choice("中文字") for _ in range(1000)) for _ in range(100)}
        known.update((t, b"") for t in known.missing(texts))
        assert texts <= known.keys() and sum(map(len, known)) <= 200_000


def test_word_scores_do_not_depend_on_the_slice(spark, monkeypatch):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5, "text string, lang string")
    model, texts = language.learn(docs), ["  the dog und die Katze " * 3, "", "Katze", "1 2 the"]
    whole = model.word_scores(texts)[2]
    monkeypatch.setattr(language, "SLICE", 7)
    assert np.allclose(model.word_scores(texts)[2], whole, rtol=1e-4) and len(whole) == 17


def test_stages_keep_columns_with_clashing_names(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(20).withColumn("_found", F.lit("own")).withColumn("found", F.lit("own"))
    kept = language.recognised(spark, docs, sf001)
    assert kept.columns == docs.columns and {(r._found, r.found) for r in kept.collect()} == {("own", "own")}


def test_lexicon_is_the_same_for_any_layout(spark):
    # Made-up insults among made-up words; toxic texts are one in fifty.
    rng = random.Random(47)
    rows = [(" ".join([word(rng) for _ in range(12)] + (["blorgface"] if k % 50 == 0 else [])), int(k % 50 == 0)) for k in range(3000)]
    first, second = (toxicity.learn(spark.createDataFrame(rows, "text string, toxic int").repartition(n), sample_rows=500) for n in (2, 7))
    assert first.weights == second.weights and any("blor" in p for p in first.weights)
