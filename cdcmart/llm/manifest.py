"""Merkle manifest of a table: one hash vouches for every row, a short proof for a single one.

Each row is a leaf. The leaves of a group, in order, form a tree in which every ``fanout``
neighbours become the hash of their joined hashes; the group's roots form one more tree. Nodes
are numbered, so the parent of a node follows from its number: one aggregate per step spreads
the children of a parent over slot columns, joins them to the parent's hash, and later gives
each child its siblings, which are all slots but its own. A step covers several levels, so a
table of a billion rows needs eight exchanges up and eight down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcmart.llm.common import materialise, read_table

FANOUT = 2
#: Most slot columns of one step; it covers as many levels as fit.
SLOTS = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, ``:`` and its text, or ``-`` for null."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def ordered(rows: DataFrame, group: str, order: list[str], fanout: int) -> DataFrame:
    """``rows`` with their ``tree`` (rank of the group, null first), ``pos`` in it and its ``height``.

    Ranges of rows are sorted by many tasks; only the row counts per range and group are summed
    up in one place. ``rows`` should be read from files, as they are sampled for the ranges.
    """
    keys = [group, *order]
    sorted_rows = materialise(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "ordered-rows")
    runs = sorted_rows.groupBy(F.col(group).alias("run_group"), F.col("part").alias("run")).agg(
        F.count("*").alias("n"), F.min("at").alias("first"))
    own = Window.partitionBy("run_group")
    before = own.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = materialise(runs.select(
        "run_group", "run", (F.dense_rank().over(Window.orderBy("run_group")) - 1).cast("long").alias("tree"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        _height(F.sum("n").over(own), fanout).alias("height")), "row-runs")
    return (sorted_rows.join(runs, (F.col("part") == F.col("run")) & F.col(group).eqNullSafe(F.col("run_group")))
            .withColumn("pos", F.col("at") + F.col("shift")).drop("run_group", "run", "shift", "part", "at"))


def _height(leaves: Column, fanout: int) -> Column:
    """Levels above the leaves: the digits of the last leaf's number in base ``fanout``."""
    return F.when(leaves == 1, 0).otherwise(F.length(F.conv((leaves - 1).cast("string"), 10, fanout)))


def _span(fanout: int) -> int:
    span = 1
    while fanout ** (span + 1) <= SLOTS:
        span += 1
    return span


def grow(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The steps from the leaves (tree, height, pos, hash) up to one node per tree.

    A step's rows are parents: ``level0`` holds the hashes from the slot columns, ``level1``
    and so on those in between, ``hash`` the parent's own.
    """
    span, steps = _span(fanout), []
    width, top = fanout**span, nodes.agg(F.max("height")).first()[0] or 0
    for done in range(0, top, span):
        slots = [F.max(F.when(F.col("pos") % width == i, F.col("hash"))).alias(f"slot{i}") for i in range(width)]
        rows = nodes.groupBy("tree", "height", F.expr(f"pos div {width}").alias("pos")).agg(*slots)
        rows = rows.withColumn("level0", F.array_compact(F.array(*[f"slot{i}" for i in range(width)])))
        for k in range(span):
            joined = (f"transform(sequence(0, (size(level{k}) - 1) div {fanout}), "
                      f"i -> sha2(array_join(slice(level{k}, i * {fanout} + 1, {fanout}), ''), 256))")
            rows = rows.withColumn(f"level{k + 1}", F.expr(f"CASE WHEN height > {done + k} THEN {joined} ELSE level{k} END"))
        nodes = materialise(rows.select("tree", "height", "pos", *[f"level{k}" for k in range(span)],
                                        F.col(f"level{span}")[0].alias("hash")), "tree-nodes")
        steps.append(nodes)
    return steps, nodes.select("tree", "hash")


def descend(nodes: DataFrame, steps: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with the columns of ``above``, which has a row and a ``path`` per tree.

    A node's own ``path`` holds, from its own level up, the joined hashes of the siblings
    ``before`` and ``after`` it, then the path of its tree.
    """
    if not steps:
        return nodes.join(above, "tree")
    known = steps[-1].join(above, "tree")
    for k in range(len(steps) - 1, -1, -1):
        known = _below(steps[k - 1] if k else nodes, known, above.columns, k * _span(fanout), fanout)
    return known


def _below(children: DataFrame, parents: DataFrame, carried: list[str], level: int, fanout: int) -> DataFrame:
    """``children``, which lie ``level`` levels above the leaves, with what their parents carry."""
    span = _span(fanout)
    siblings = []
    for k in range(span):
        own = f"cast(pos % {fanout**span} div {fanout**k} as int)"
        first = f"({own} - {own} % {fanout})"
        siblings.append(f"named_struct('before', array_join(slice(up{k}, {first} + 1, {own} - {first}), ''), "
                        f"'after', array_join(slice(up{k}, {own} + 2, {first} + {fanout - 1} - {own}), ''))")
    path = f"concat(slice(array({', '.join(siblings)}), 1, greatest(0, least({span}, height - {level}))), above)"
    known = parents.select(*[c for c in carried if c != "path"], F.col("pos").alias("parent"), F.col("path").alias("above"),
                           *[F.col(f"level{k}").alias(f"up{k}") for k in range(span)])
    joined = children.withColumn("parent", F.expr(f"pos div {fanout**span}")).join(known, ["tree", "parent"])
    return joined.select(*children.columns, *[c for c in carried if c not in ("tree", "path")], F.expr(path).alias("path"))


def manifest(rows: DataFrame, group: str, order: list[str], fanout: int = FANOUT) -> DataFrame:
    """``rows``, which have a ``hash`` each, with their ``subroot``, ``root`` and ``path``.

    Trees are built per ``group`` value in the order of the columns ``order``, and over the
    groups' roots in the order of the groups, null first. A last run of fewer than ``fanout``
    nodes, even a single one, is hashed like any other; the only row of a group is its root.
    Rows equal in ``order`` should differ in nothing else. An empty table has no root.
    """
    leaves = ordered(rows, group, order, fanout)
    steps, subroots = grow(leaves, fanout)
    size = Window.partitionBy(F.lit(0))
    groups = materialise(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), "hash",
                                         _height(F.count("*").over(size), fanout).alias("height")), "group-roots")
    upper, root = grow(groups, fanout)
    none = F.array().cast("array<struct<before:string,after:string>>")
    paths = descend(groups, upper, root.select("tree", F.col("hash").alias("root"), none.alias("path")), fanout)
    tops = paths.select(F.col("pos").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    return descend(leaves, steps, tops, fanout).select(*rows.columns, "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def proof_hash(path: Column) -> Column:
    """One hash for a whole path: of all siblings, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether its received copy still fits the root.

    The received copies have one more character noted than the originals in a seventh of the
    documents, so those with a noted length must fail.
    """
    docs = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    received = [F.when(changed, F.col(c) + 1).otherwise(F.col(c)) if c == "n_chars" else F.col(c) for c in FIELDS]
    leaves = materialise(docs.select("doc_id", "lang", leaf_hash(*map(F.col, FIELDS)).alias("hash"),
                                     F.when(changed, leaf_hash(*received)).alias("received")), "leaves")
    rows = manifest(leaves, "lang", ["doc_id", "hash"])
    back = folded(F.coalesce("received", "hash"), F.col("path"))
    return (rows.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", proof_hash(F.col("path")).alias("proof_sha256"),
                        back.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
