"""Quality rules over whole texts, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured and one bit
per failed rule; a policy is a set of rules, so a new policy version, or the question what a
policy would keep without one of its rules, needs only bitwise operations on the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.llm.common import other_columns, read_table

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A rule fails where ``fails``, SQL over the measures, is true. ``bit`` never changes."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > 3 * n_words"),
    Rule(3, "repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 25 * n_words"),
)
BASE = ("few_words", "repeated_words")
#: Versions of the policy: the rules that a kept document must pass.
POLICIES = {
    "v1": BASE,
    "v2": BASE + ("symbols", "repeated_lines", "short_words", "long_words"),
}
CURRENT = "v2"


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << r.bit for r in RULES if r.name in rules)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of each whole text; a null text has no words.

    Words are runs of characters other than ASCII white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier line. ``n_repeat_words`` counts words inside windows of
    three words that occur at least twice in the text: window hashes are sorted with their
    positions, so equal windows become neighbours, and the work is that of a sort even for very
    long or very repetitive texts. Columns of ``docs`` named like a
    measure are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    solid = F.translate("body", WHITE, "")
    windows = ("CASE WHEN n_words >= 3 THEN transform(sequence(0, n_words - 3), "
               "i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS hash, i AS at)) ELSE array() END")
    twice = ("filter(sorted, (v, k) -> v.hash = get(sorted, k - 1).hash OR v.hash = get(sorted, k + 1).hash)")
    return (docs.select(F.struct(*other_columns(docs, *MEASURES)).alias("row"), body.alias("body"))
            .withColumn("trimmed", F.btrim("body", F.lit(WHITE)))
            .withColumn("words", F.when(F.col("trimmed") == "", F.array().cast("array<string>"))
                        .otherwise(F.split("trimmed", "[ \\t-\\r]+")))
            .withColumn("lines", F.expr("transform(filter(split(body, '\\n'), x -> btrim(x, ' \\t\\u000b\\u000c\\r') != ''), x -> xxhash64(x))"))
            .withColumn("solid", solid).withColumn("n_words", F.size("words"))
            .withColumn("sorted", F.sort_array(F.expr(windows).cast("array<struct<hash:bigint,at:int>>")))
            .withColumn("places", F.sort_array(F.expr(f"transform({twice}, v -> v.at)")))
            # One element to a row: filters on the measures stay above, where each is computed once.
            .select("row", F.explode(F.array(F.struct(
                F.col("n_words").cast("long").alias("n_words"), F.length("solid").cast("long").alias("word_chars"),
                (F.length("solid") - F.length(F.translate("solid", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.expr("aggregate(transform(places, (p, k) -> least(3L, get(places, k + 1) - p)), 0L, (a, x) -> a + x)")
                .alias("n_repeat_words")))).alias("measures")).select("row.*", "measures.*"))


def ledger(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the measures and ``failed``, a bigint with the bit of each failed rule set."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in rules]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    rows = measured(docs, text)
    return rows.select(*other_columns(rows, "failed"), failed.alias("failed"))


def passes(failed: Column, policy: tuple[str, ...]) -> Column:
    """Whether a document with these failure bits passes a policy."""
    return failed.bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablation(rows: DataFrame, policies: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """What each policy keeps, and what it would keep without each of its rules.

    Reads only the ledger's bits, counted per combination. Columns: policy, without (null for
    the whole policy), kept. An empty ledger keeps 0 everywhere.
    """
    cases = [(name, without, mask(tuple(r for r in policy if r != without)))
             for name, policy in (policies or POLICIES).items() for without in (None, *policy)]
    sums = rows.groupBy("failed").count().agg(*[
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(m).cast("long")) == 0, F.col("count"))), F.lit(0)).alias(f"c{i}")
        for i, (_, _, m) in enumerate(cases)])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("policy"), F.lit(without).cast("string").alias("without"), F.col(f"c{i}").alias("kept"))
        for i, (name, without, _) in enumerate(cases)])).alias("c")).select("c.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, failure bits and the current policy's verdict for every document."""
    rows = ledger(read_table(spark, folder, "documents"))
    return rows.select("doc_id", *[m for m in MEASURES if m != "n_lines"],
                       (~passes(F.col("failed"), BASE)).alias("base_failed"),
                       passes(F.col("failed"), POLICIES[CURRENT]).alias("kept"), "failed")
