"""Language of texts and of their spans.

The script of a word narrows down its languages. Each word gets a score per remaining
language from its letter trigrams, and a Viterbi pass over the words with a penalty for
switching labels spans of mixed text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cdcmart.llm.common import read_table
from cdcmart.llm.tokens import text_slices

#: Labelled documents of each language that a model is learned from, about, at most; chosen by a hash of the text.
SAMPLE_ROWS = 20_000
#: Trigrams share this many cells.
CELLS = 1 << 16
#: Characters whose scores are held at once.
SLICE = 1 << 20
#: Cost of changing language between two words, in nats.
SWITCH = 8.0
#: Least share of a document's words in its main language for it to count as recognised.
LEAST_SHARE = 0.5
UNKNOWN = "und"
#: First code point of ranges of scripts; letters in between belong to the range before.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "indic"), (0x0E00, "thai"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x2C60, "latin"), (0x2C80, "other"), (0x3040, "kana"), (0x3100, "han"),
    (0xA000, "other"), (0xA640, "cyrillic"), (0xA720, "latin"), (0xA800, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "latin"), (0xFB13, "other"), (0xFF21, "latin"), (0xFF66, "kana"), (0x10000, "other"), (0x20000, "han"),
)
NAMES = sorted({name for _, name in SCRIPTS})


@lru_cache(maxsize=1)
def letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter or 0, and the script's number."""
    lower = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if (x := chr(c)).isalpha():
            lower[c] = ord(x.lower()[0])
    script = np.zeros(0x110000, np.uint8)
    for first, name in SCRIPTS:
        script[first:] = NAMES.index(name)
    return lower, script


def words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """All words of ``texts``: first position, script, number of words per text; and the trigram cell of each position.

    Positions count characters over all texts, each followed by a break.
    """
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lower, script = letters()
    own = lower[codes]
    solid = own > 0
    begin = np.flatnonzero(solid & ~np.append(False, solid[:-1]))
    one, two = np.append(np.uint32(0), own[:-1]), np.append(np.uint32([0, 0]), own[:-2])[:len(own)]
    two = np.where(one > 0, two, 0)
    cells = ((own * np.uint32(0x9E3779B1)) ^ (one * np.uint32(0x85EBCA6B)) ^ (two * np.uint32(0xC2B2AE35)))
    cells = np.where(solid | (one > 0), (cells ^ (cells >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16), CELLS)
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.append(0, np.searchsorted(begin, ends)))
    return begin, script[codes[begin]], counts, cells.astype(np.int32)


@dataclass
class Model:
    """``scores``: log probability of each trigram cell by language, with a last row of zeros.
    ``scripts``: whether a language (column) is written in a script (row)."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def word_scores(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """First position of each word, words per text, scores, whether a language uses the word's script, and scores by trigrams alone."""
        begin, script, counts, cells = words(texts)
        if not len(begin) or not self.languages:
            none = np.zeros((len(begin), len(self.languages)), np.float32)
            return begin, counts, none, np.zeros(len(begin), bool), none
        sums = np.zeros((len(begin), len(self.languages)), np.float32)
        for a in range(0, len(cells), SLICE):
            # Words that begin in this slice, after what is left of the one before it.
            first, last = np.searchsorted(begin, (a + 1, a + SLICE))
            starts = np.append(a, begin[first:last])
            parts = np.add.reduceat(self.scores[cells[a:a + SLICE]], starts - a, axis=0)
            own = np.arange(first - 1, last)
            sums[own[own >= 0]] += parts[own >= 0]
        known = self.scripts[script]
        return begin, counts, np.where(known, sums, sums.min(1, keepdims=True) - 4 * SWITCH), known.any(1), sums

    def labels(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Best language of each word. All texts take their n-th word together."""
        order = np.argsort(-counts, kind="stable")
        starts = (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), "right")
        back = np.zeros(scores.shape, np.int16)
        best = np.zeros((len(counts), scores.shape[1]), np.float32)
        own = np.arange(scores.shape[1], dtype=np.int16)
        for t, n in enumerate(active.tolist()):
            at, now = starts[:n] + t, best[:n]
            top = now.argmax(1)
            change = now.max(1)[:, None] - SWITCH
            back[at] = np.where(now >= change, own, top[:, None])
            now = np.maximum(now, change) + scores[at]
            best[:n] = now - now.max(1)[:, None]
        out = np.zeros(len(scores), np.int16)
        state = best.argmax(1)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at = starts[:n] + t
            out[at] = state[:n]
            state[:n] = back[at, state[:n]]
        return out

    def spans(self, texts: list[str]) -> list[dict]:
        """For each text its main language, that language's share of the words, the closest language, and the spans."""
        begin, counts, scores, known, sums = self.word_scores(texts)
        label = np.where(known, self.labels(scores, counts), -1) if known.any() else np.full(len(begin), -1)
        out, word, at = [], 0, 0
        for text, n in zip(texts, counts.tolist()):
            own, first = label[word:word + n], begin[word:word + n] - at
            totals = np.bincount(own + 1, minlength=len(self.languages) + 1)
            top = int(totals[1:].argmax()) if len(self.languages) else 0
            edges = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if n else []
            cuts = [0, *first[edges[1:]].tolist(), len(text)] if n else []
            main = self.languages[top] if n and totals[1:].any() else UNKNOWN
            closest = main
            if main == UNKNOWN and n and self.languages:
                closest = self.languages[int(sums[word:word + n].sum(0, dtype=np.float64).argmax())]
            out.append({"language": main, "closest": closest, "share": float(totals[top + 1] / n) if n and main != UNKNOWN else 0.0,
                        "spans": [{"language": self.languages[own[e]] if own[e] >= 0 else UNKNOWN, "start": a, "stop": b}
                                  for e, a, b in zip(edges, cuts, cuts[1:])]})
            word, at = word + n, at + len(text) + 1
        return out


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Model of the languages named in ``lang``; rows with a null text or language are left out.

    A language with at most ``sample_rows`` rows is learned from all of them, however large the
    table is. Of a more frequent one about that many are drawn, the least hash among them.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    rows = rows.withColumn("mark", F.pmod(F.xxhash64("text"), F.lit(1 << 20)))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min("mark").alias("least"))
    rows = (rows.join(F.broadcast(sizes), "lang")
            .where((F.col("mark") * F.col("n") < sample_rows << 20) | (F.col("mark") == F.col("least"))).select("text", "lang"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for name in set(langs):
                own = [t for t, x in zip(texts, langs) if x == name]
                for a, b in text_slices(own):
                    _, script, _, cells = words(own[a:b])
                    both = np.append(np.bincount(cells, minlength=CELLS + 1)[:CELLS], np.bincount(script, minlength=len(NAMES)))
                    totals[name] = totals.get(name, 0) + both
        for name, sums in totals.items():
            held = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(held), pa.string()), pa.array(held, pa.int32()),
                                              pa.array(sums[held], pa.int64())], ["lang", "cell", "n"])

    # At most one number for each language and cell reaches the driver.
    found = (rows.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))).toPandas()
    languages = sorted(found["lang"].unique())
    sums = np.zeros((CELLS + len(NAMES), len(languages)))
    sums[found["cell"], np.searchsorted(languages, found["lang"])] = found["n"]
    cells, scripts = sums[:CELLS] + 0.5, sums[CELLS:]
    scores = np.log(cells / cells.sum(0)) if languages else cells
    return Model(languages, np.vstack([scores, np.zeros((1, len(languages)))]).astype(np.float32),
                 scripts > 0.01 * scripts.sum(0))


def identified(text: Column, model: Model) -> Column:
    """Struct of language, closest, share and spans (language, start, stop) of each whole text.

    The language is 'und' and the share 0 for a text that is null, has no letter, or is
    written in scripts of none of the model's languages; for the last of these ``closest`` is
    the language with the best score by letters alone, otherwise it equals the language. Of
    equally frequent languages the first by name wins.
    """
    kind = pa.struct([("language", pa.string()), ("closest", pa.string()), ("share", pa.float64()),
                      ("spans", pa.list_(pa.struct([("language", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])))])

    @arrow_udf("language string, closest string, share double, spans array<struct<language: string, start: int, stop: int>>")
    def of(texts: pa.Array) -> pa.Array:
        values, out = texts.to_pylist(), []
        for a, b in text_slices(values, 1_000_000):
            out += model.spans(values[a:b])
        return pa.array(out, kind)

    return of(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def corpus_model(spark: SparkSession, folder: str) -> Model:
    """Model learned from the corpus's own language marks, without the third held out for measuring."""
    return learn(read_table(spark, folder, "documents").where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document and its share of the words.

    A text in a script that no known language uses gets the closest language with score 0;
    'und' is left for texts without letters.
    """
    found = identified(F.col("text"), corpus_model(spark, folder))
    rows = read_table(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.closest").alias("lang_pred"), F.col("found.share").alias("score"))


def recognised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents mainly written in one known language, unchanged."""
    found = docs.select(F.struct("*").alias("row"), identified(F.col("text"), corpus_model(spark, folder)).alias("found"))
    return found.where((F.col("found.language") != UNKNOWN) & (F.col("found.share") >= LEAST_SHARE)).select("row.*")
