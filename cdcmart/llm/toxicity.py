"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: case, letters of other scripts that look Latin, and digits written
for letters. The lexicon holds words and word beginnings with weights learned from labels;
a word counts once, with its heaviest match, unless it lies in an exception phrase. The sum
is divided by the text's length in words.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass, field
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cdcmart.llm.common import materialise, read_table
from cdcmart.llm.hashing import shingles
from cdcmart.llm.tokens import text_slices

#: Rows of each label that a lexicon is learned from, about, at most; chosen by a hash of the text.
SAMPLE_ROWS = 20_000
#: Patterns that may enter the lexicon by chance; the threshold on the sum absorbs them.
CHANCE_PATTERNS = 5
#: Score from which a text counts as toxic.
THRESHOLD = 0.3
#: Lengths of the word beginnings that can enter the lexicon, besides whole words.
STEMS = range(4, 8)
#: Cyrillic and Greek letters that look like the Latin letter below them.
LOOKALIKES = str.maketrans("аеорсухіјѕԁһӏкмтвнαορνικτυχ",
                           "aeopcyxijsdhlkmtbhaopviktux")
#: Digits and signs written for letters.
SUBSTITUTES = str.maketrans("0134578@$", "oieastbas")
#: Harmless phrases that contain a lexicon word.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "class clown", "clown fish", "pond scum", "soap scum")


class Folding(dict):
    """Translation table, filled as characters turn up: letters folded, the rest a space."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        plain = unicodedata.normalize("NFKC", c).lower().translate(LOOKALIKES).translate(SUBSTITUTES)
        self[code] = "" if unicodedata.category(c) in ("Cf", "Mn") else plain if plain.isalpha() else " "
        return self[code]


FOLDING = Folding()


def fold(text: str) -> str:
    """The text in folded letters, words apart by spaces, with a space at either end."""
    return f" {text.translate(FOLDING)} "


@dataclass
class Lexicon:
    """``weights`` by pattern: ' word ' or ' beginning'. ``middle`` is the sum per word scored 0.3."""

    weights: dict[str, float] = field(default_factory=dict)
    middle: float = 0.01
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for pattern, weight in self.weights.items():
            out.add_word(pattern, (len(pattern), weight))
        for phrase in self.exceptions:
            out.add_word(own := " ".join(fold(phrase).split()).join("  "), (len(own), None))
        out.make_automaton()
        return out


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Sum of the heaviest match of each matched word, per word of the text."""
    folded = fold(text)
    hits: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (size, weight) in automaton.iter(folded):
        start = end - size + 1
        if weight is None:
            spared.append((start, end))
        else:
            hits[start] = max(weight, hits.get(start, 0.0))
    if not hits:
        return 0.0
    for a, b in spared:
        for k in [k for k in hits if a <= k < b]:
            del hits[k]
    return sum(hits.values()) / len(folded.split())


def patterns(word: str) -> list[str]:
    return [f" {word} "] + [f" {word[:k]}" for k in STEMS if k <= len(word)]


def one_of_each(rows: DataFrame) -> DataFrame:
    """One of the texts that are nearly equal, so that a much-copied text counts once.

    Texts sharing the least shingle hash in any of four bins count as nearly equal.
    """
    def keyed(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            keys = [[int(h[h >> np.uint64(62) == k].min(initial=2**64 - 1) >> np.uint64(1)) for k in range(4)]
                    for a, b in text_slices(texts) for h in shingles([t.encode() for t in texts[a:b]])]
            own = [crc32(t.encode()) for t in texts]
            columns = [pa.array([x if (x := row[k]) < 2**63 - 1 else o for row, o in zip(keys, own)], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("label"), *columns], ["text", "label", "a", "b", "c", "d"])

    rows = rows.mapInArrow(keyed, "text string, label int, a long, b long, c long, d long")
    for key in "abcd":
        # The least hash decides which text stays, so that every run learns the same.
        least = F.min(F.struct(F.xxhash64("text"), *[c for c in ("text", "a", "b", "c", "d") if c != key])).alias("own")
        rows = rows.groupBy("label", key).agg(least).select("label", key, "own.*").select("text", "label", "a", "b", "c", "d")
    return rows.select("text", "label")


def learn(labelled: DataFrame, text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Lexicon from rows with a text and a 0/1 label; empty when no row is labelled 1.

    A pattern enters when its share of toxic texts is too high for chance, given how many
    patterns are tried, and at least eight times its share of the others. Its weight is the
    log of that ratio. Of near copies one text counts. Of each label about ``sample_rows`` rows
    are drawn, so that toxic texts don't get lost among a great many others.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("text IS NOT NULL AND label IN (0, 1)")
    counted = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic_share, other_share = (min(1.0, sample_rows / max(1, counted.get(k, 0))) for k in (1, 0))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.when(F.col("label") == 1, toxic_share).otherwise(other_share) * (1 << 20)
    rows = materialise(one_of_each(rows.where(drawn)), "labelled")
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def of_each(batches):
        for batch in batches:
            for text in batch.column("text").to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array({p for w in set(fold(text).split()) for p in patterns(w)}, pa.string())], ["pattern"])

    frequent = [r.pattern for r in rows.where("label = 1").select("text").mapInArrow(of_each, "pattern string")
                .groupBy("pattern").count().where(F.col("count") >= max(3, toxic // 200)).collect()]
    if not frequent:
        return Lexicon()
    candidates = Lexicon(dict.fromkeys(frequent, 1.0), exceptions=())

    def counts(batches):
        automaton, totals = candidates.automaton(), {}
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                folded = fold(" ".join(set(fold(text).split())))
                for p in {folded[e - n + 1:e + 1] for e, (n, _) in automaton.iter(folded)}:
                    totals.setdefault(p, [0, 0])[label] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([v[0] for v in totals.values()], pa.int64()),
                                          pa.array([v[1] for v in totals.values()], pa.int64())], ["pattern", "clean", "toxic"])

    found = (rows.where("label IN (0, 1)").mapInArrow(counts, "pattern string, clean long, toxic long").groupBy("pattern")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).collect())
    weights = {}
    for r in found:
        expected = (r.toxic + r.clean) * toxic / (toxic + clean)
        surprise = r.toxic * math.log(r.toxic / expected) + (r.clean * math.log(r.clean / (r.toxic + r.clean - expected)) if r.clean else 0.0) if r.toxic else 0.0
        weight = math.log((r.toxic + 0.5) / (toxic + 1)) - math.log((r.clean + 0.5) / (clean + 1))
        if weight >= math.log(8) and surprise > math.log(len(found) / CHANCE_PATTERNS):
            weights[r.pattern] = weight
    seen = rows.select("label", densities(F.col("text"), Lexicon(weights)).alias("d")).collect()
    return Lexicon(weights, middle([(r.d, r.label) for r in seen]))


def middle(scored: Iterable[tuple[float, int]]) -> float:
    """The density above 0 that parts toxic from other texts with the fewest errors."""
    scored = sorted((d, label) for d, label in scored if d > 0)
    if not scored:
        return 0.01
    wrong = best = sum(1 for _, label in scored if not label)
    at = scored[0][0] / 2
    for (d, label), (after, _) in zip(scored, scored[1:]):
        wrong += 1 if label else -1
        if wrong < best and after > d:
            best, at = wrong, math.sqrt(d * after)
    return at


def densities(text: Column, lexicon: Lexicon) -> Column:
    @arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        automaton = lexicon.automaton()
        return pa.array([density(t, automaton) for t in texts.to_pylist()], pa.float64())

    return of(F.coalesce(text, F.lit("")))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of each whole text; 0 without a match, for a null or an empty text."""
    if not lexicon.weights:
        return F.lit(0.0)
    d = densities(text, lexicon)
    return d / (d + lexicon.middle * (1 - THRESHOLD) / THRESHOLD)


def labelled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with labels for learning: the quarter held out for measuring is left out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return read_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out from learning."""
    lexicon = learn(labelled_texts(spark, folder))
    rows = read_table(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                                         toxicity(F.col("text"), lexicon).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose score stays under the threshold, unchanged."""
    return docs.where(toxicity(F.col("text"), learn(labelled_texts(spark, folder))) < THRESHOLD)
