"""Find secrets in texts that may hold source code or configuration.

Fixed patterns find common forms. Beyond them, assignments are read as a programmer would:
names and the literals they get, in the syntax of most languages and configuration files. A
name given another name takes that one's literal. What a literal is used for tells more than its
looks, so it is scored by the most sensitive name that it reaches.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.llm.common import read_table
from cdcmart.llm.tokens import text_slices

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Kinds of spans in the order in which those with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
LITERAL = "literal"

#: A name and its assignment: name = , name := , name: , "name": , names["name"] = , name => , name: type =
TARGET = re.compile(r"""(?<![\w.$-])([A-Za-z_][\w.-]*+)["']?\]?[ \t]*+"""
                    r"""(?::[ \t]*+[A-Za-z_][\w.\[\]]*+[ \t]*+=(?![=>])|=>|:=|=(?!=)|:(?![:/=]))[ \t]*+""", re.A)
#: What may follow: a quoted literal; a reference like ${NAME}; a plain word that isn't a call.
VALUE = re.compile(r"""[rbuf]?(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)"""
                   r"""|\$\{?(?P<reference>[A-Za-z_]\w*+)\}?|(?P<bare>[^\s"'`,;(){}\[\]<>$]++)(?![(\[{$])""", re.A)
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: How surely a name that holds these words names a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0, "credential": 1.0, "credentials": 1.0,
    "apikey": 1.0, "api key": 1.0, "access key": 1.0, "secret key": 1.0, "private key": 1.0, "auth key": 1.0, "signing key": 1.0,
    "encryption key": 1.0, "pass": 0.8, "auth": 0.7, "authorization": 0.7, "bearer": 0.7, "key": 0.5, "salt": 0.5, "signature": 0.5,
}
#: A name that ends in one of these tells about a secret without being one.
ABOUT = {"name", "id", "type", "url", "uri", "path", "file", "field", "label", "length", "size", "count", "hint", "policy", "ttl", "expiry"}
PLACEHOLDER = re.compile(r"example|change.?me|your|placeholder|dummy|redacted|xxx|\*\*\*|\.\.\.|\$\{|\{\{|<|%s", re.I)
SHORTEST = 8
#: Bits of a literal from which its length and variety no longer lower its score.
FULL_BITS = 36
THRESHOLD = 0.5


@lru_cache(maxsize=100_000)
def sensitivity(name: str) -> float:
    """0 to 1: how surely ``name``, in any usual spelling, names a secret."""
    words = [w.lower() for w in WORDS.findall(name.rsplit(".", 1)[-1])]
    best = max((SENSITIVE.get(w, 0.0) for w in [*words, *map(" ".join, zip(words, words[1:]))]), default=0.0)
    return best * 0.2 if words and words[-1] in ABOUT else best


def plausibility(literal: str, quoted: bool) -> float:
    """0 to 1: how well a literal could be a secret: long, varied, and neither a placeholder nor plain words."""
    if len(literal) < SHORTEST or PLACEHOLDER.search(literal):
        return 0.0
    n = len(literal)
    bits = -sum(c * math.log2(c / n) for c in Counter(literal).values())
    kinds = sum(bool(re.search(p, literal)) for p in (r"[a-z]", r"[A-Z]", r"\d", r"[^\w\s.-]"))
    plain = kinds < 2 or " " in literal
    return min(1.0, bits / FULL_BITS) * ((0.6 if quoted else 0.3) if plain else 1.0)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns' matches, leftmost first and without overlaps per kind."""
    spans = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def assigned_literals(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, name, score) of every literal with the most sensitive name that it reaches.

    A reference takes the literal that its name last had before, or else gets first later on.
    """
    uses, first = [], {}
    for target in TARGET.finditer(text):
        value = VALUE.match(text, target.end())
        if value:
            uses.append((target[1], value))
            if value["quoted"] is not None:
                first.setdefault(target[1], value)
    held: dict[str, re.Match] = {}
    reached: dict[tuple[int, int], tuple[float, str]] = {}
    for name, value in uses:
        other = value["reference"] or value["bare"]
        if value["quoted"] is None:
            value = held.get(other) or first.get(other) or (None if value["reference"] else value)
        if value is None:
            held.pop(name, None)
            continue
        held[name] = value
        part = "bare" if value["quoted"] is None else "quoted"
        weight = sensitivity(name)
        if weight >= THRESHOLD:
            score = weight * plausibility(value[part], part == "quoted")
            reached[value.span(part)] = max(reached.get(value.span(part), (0.0, "")), (score, name))
    return [(*span, name, score) for span, (score, name) in sorted(reached.items())]


def secret_spans(text: str) -> list[dict]:
    """All spans by start: those of the fixed patterns, and literals that score enough and don't overlap these."""
    base = base_spans(text)
    spans = [{"kind": kind, "start": a, "end": b, "name": None, "score": 1.0} for a, b, kind in base]
    if "=" in text or ":" in text:
        starts, ends = [a for a, _, _ in base], []
        for _, b, _ in base:
            ends.append(max(b, ends[-1] if ends else 0))
        for a, b, name, score in assigned_literals(text):
            before = bisect_right(starts, b - 1)
            if score >= THRESHOLD and (not before or ends[before - 1] <= a):
                spans.append({"kind": LITERAL, "start": a, "end": b, "name": name, "score": score})
    order = (*BASE_KINDS, LITERAL)
    return sorted(spans, key=lambda s: (s["start"], order.index(s["kind"])))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())]))


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id and ``spans`` of each row: kind, start, end (code points, end exclusive), name and score.

    Whole texts are read; a null text has no spans, repeated rows get equal ones, and an empty
    table gives no rows. Other columns aren't read.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def work(batches):
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for a, b in text_slices(texts):
                yield pa.RecordBatch.from_arrays([ids.slice(a, b - a), pa.array([secret_spans(t) for t in texts[a:b]], SPANS)], ["doc_id", "spans"])

    return rows.mapInArrow(work, "doc_id long, spans array<struct<kind:string,start:long,end:long,name:string,score:double>>")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: matches per fixed pattern, a hash of their places, and all places."""
    rows = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != LITERAL)
    return rows.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
