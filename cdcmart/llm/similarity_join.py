"""All pairs of texts with similar word shingles, found by a chosen-path join.

Sets of shingles are split recursively: in a node each set follows the few of its shingles
whose hash, drawn anew for the node, is small. Sets that share much of their content keep
meeting on the same paths. Small nodes are compared by brute force and larger ones are split
further; what does not fall apart is a dense group, compared in blocks.
Independent runs repeat this until a pair at the threshold is met with the wanted recall.
Every comparison is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.llm.common import broadcast_if_small, materialise, read_table
from cdcmart.llm.hashing import mix, shingles

SIMILARITY = 0.8
WORDS = 5
RECALL = 0.99
DEPTH = 3
#: Nodes with more sets are split further.
SMALL = 200
#: A node that keeps this share of its parent's sets does not fall apart: it is compared at once.
DENSE = 0.8
#: Sets compared with each other in one step of a dense node.
BLOCK = 2048
U = np.uint64


def runs_needed(recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met in a node of full depth.

    Such a pair follows at least one common shingle per node on average: exactly one when one
    text's shingles contain the other's, more when the two are closer in length.
    """
    met = 1.0
    for _ in range(depth):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def paths(tokens: np.ndarray, similarity: float, runs: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each depth the nodes that a set reaches, with their parents."""
    nodes = mix(np.arange(1, runs + 1, dtype=U))
    limit = U(min(2**64 - 1, int(2**64 / (similarity * len(tokens)))))
    out = []
    for _ in range(DEPTH):
        parent, token = np.nonzero(tokens * (nodes | U(1))[:, None] <= limit) if len(nodes) else (np.zeros(0, int),) * 2
        children = mix(nodes[parent] ^ tokens[token])
        out.append((nodes[parent].astype(np.int64), children.astype(np.int64)))
        nodes = children
    return out


def shingle_sets(docs: DataFrame, text: str, doc_id: str, words: int, similarity: float, runs: int) -> DataFrame:
    """One row per document: row, doc_id, a, b (hash of the text), tokens and the nodes of each depth."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), *text_key(F.col(text)), body.alias("text"))
    longs = pa.list_(pa.int64())
    names = [f"{kind}{d}" for d in range(1, DEPTH + 1) for kind in ("parents", "nodes")]
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("tokens", pa.binary()),
                        *[(n, longs) for n in names]])

    def cut(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch.column("text")
            for start in range(0, len(texts), 500):
                part = texts.slice(start, 500)
                columns: list[list] = [[] for _ in range(1 + len(names))]
                for found in shingles([t.encode() for t in part.to_pylist()], words):
                    tokens = np.unique(found)
                    columns[0].append(np.unique((tokens >> U(32)).astype("<u4")).tobytes())
                    reached = paths(tokens, similarity, runs) if len(tokens) else [(tokens.astype(np.int64),) * 2] * DEPTH
                    for column, values in zip(columns[1:], (v for pair in reached for v in pair)):
                        column.append(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(part)), pa.int64()), *[batch.column(c).slice(start, 500) for c in ("doc_id", "a", "b")],
                     pa.array(columns[0], pa.binary()), *[pa.array(c, longs) for c in columns[1:]]], schema=schema)
                row += len(part)

    return rows.mapInArrow(cut, "row long, doc_id long, a long, b long, tokens binary, " + ", ".join(f"{n} array<long>" for n in names))


def text_key(text: Column) -> list[Column]:
    """Two 64-bit hashes that stand for a whole text; a null text is empty."""
    body = F.coalesce(text, F.lit(""))
    return [F.xxhash64(body).alias("a"), F.xxhash64(F.lit(1), body).alias("b")]


def leaves(texts: DataFrame) -> DataFrame:
    """Nodes whose sets are to be compared: node, row, size. Of nodes with equal members one stays."""
    found, split = [], None
    for depth in range(1, DEPTH + 1):
        rows = texts.select("row", F.explode(F.arrays_zip(F.col(f"parents{depth}").alias("parent"), F.col(f"nodes{depth}").alias("node"))).alias("n"))
        rows = rows.select("row", F.col("n.parent").alias("parent"), F.col("n.node").alias("node"))
        if split is not None:
            rows = rows.join(broadcast_if_small(split), "parent")
        above = F.lit(None).cast("long") if split is None else F.max("above")
        sizes = rows.groupBy("node").agg(F.count("*").alias("size"), above.alias("above"), F.sum(F.xxhash64("row") % (1 << 40)).alias("members")).where("size > 1")
        sizes = materialise(sizes, "node-sizes")
        last = depth == DEPTH
        ready = F.lit(last) | (F.col("size") <= SMALL) | F.coalesce(F.col("size") >= DENSE * F.col("above"), F.lit(False))
        chosen = materialise(sizes.where(ready).groupBy("size", "members").agg(F.min("node").alias("node")).select("node", "size"), "chosen-nodes")
        found.append(rows.join(broadcast_if_small(chosen), "node").select("node", "row", "size"))
        split = materialise(sizes.where(~ready).select(F.col("node").alias("parent"), F.col("size").alias("above")), "split-nodes")
        if not last and split.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return materialise(out, "leaves")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sorted arrays without repeats."""
    m = len(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    values, index, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    out = np.zeros((m, m), np.float32)
    # Values in many sets: products of dense 0/1 matrices. Values in few: their pairs one by one.
    common = np.flatnonzero(counts > max(1, m // 32)) if m > 32 else np.flatnonzero(counts > 1)
    number = np.full(len(values), -1)
    number[common] = np.arange(len(common))
    column = number[index]
    for start in range(0, len(common), 4096):
        held = (column >= start) & (column < start + 4096)
        dense = np.zeros((m, min(4096, len(common) - start)), np.float32)
        dense[owner[held], column[held] - start] = 1
        out += dense @ dense.T
    few = (column < 0) & (counts[index] > 1)
    order = np.argsort(index[few], kind="stable")
    owners, sizes = owner[few][order], counts[index[few][order]]
    for size in np.unique(sizes):
        groups = owners[sizes == size].reshape(-1, size)
        step = max(1, 2_000_000 // int(size) ** 2)
        for k in range(0, len(groups), step):
            g = groups[k:k + step]
            out += np.bincount((g[:, :, None] * m + g[:, None, :]).ravel(), minlength=m * m).reshape(m, m)
    return out


def compare(node: int, cell: tuple[int, int], rows: np.ndarray, blocks: np.ndarray, copies: np.ndarray, tokens: list[bytes],
            others: list[list[int]], similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a node that have a similar text in it, the least row each is connected to, and its links.

    A pair that meets in several nodes counts in the first of them only. ``cell`` names the two
    blocks to compare; ``copies`` is how many documents each text stands for.
    """
    sets = [np.frombuffer(t, "<u4") for t in tokens]
    shared, sizes = overlaps(sets), np.array([len(s) for s in sets], np.float32)
    alike = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(alike, False)
    if cell[0] != cell[1]:
        alike &= blocks[:, None] != blocks
    linked = np.flatnonzero(alike.any(1))
    if not len(linked):
        return rows[:0], rows[:0], rows[:0]
    alike, rows = alike[np.ix_(linked, linked)], rows[linked]
    root = np.arange(len(rows))
    by_row = np.argsort(rows)
    alike, rows, linked = alike[np.ix_(by_row, by_row)], rows[by_row], linked[by_row]
    while True:
        least = np.minimum(root, np.where(alike, root, len(rows)).min(1))
        least = least[least]
        if (least == root).all():
            break
        root = least
    earlier = [[o for o in others[k] if o < node] for k in linked.tolist()]
    names = {o: i for i, o in enumerate(set().union(*earlier))}
    if names:
        held = np.zeros((len(rows), len(names)), np.float32)
        for k, own in enumerate(earlier):
            held[k, [names[o] for o in own]] = 1
        alike &= held @ held.T == 0
    return rows, rows[root], (alike @ copies[linked]).astype(np.int64)


def links(texts: DataFrame, similarity: float) -> DataFrame:
    """Similar texts by node: row, root (a row it is connected to), links (documents, counted once over all nodes)."""
    found = leaves(texts)
    members = materialise(found.groupBy("row").agg(F.collect_list(F.struct("node", "size")).alias("at")), "members")
    rows = (texts.select("row", "copies", "tokens").join(broadcast_if_small(members), "row")
            .withColumn("others", F.col("at.node")).withColumn("at", F.explode("at"))
            .select("row", "copies", "tokens", "others", F.col("at.node").alias("node"), F.expr(f"cast(ceil(at.size / {BLOCK}) as int)").alias("blocks"))
            .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("blocks", "other"))

    def search(batches):
        key, held = None, []

        def finish():
            if len(held) < 2:
                return None
            row, copies, tokens, others, block = zip(*held)
            out = compare(key[0], key[1:], np.array(row), np.array(block), np.array(copies), tokens, others, similarity)
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["row", "root", "links"]) if len(out[0]) else None

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("node", "i", "j", "row", "copies", "tokens", "others", "block")]
            for node, i, j, *rest in zip(*columns):
                if (node, i, j) != key:
                    if (ready := finish()) is not None:
                        yield ready
                    key, held = (node, i, j), []
                held.append(rest)
        if (ready := finish()) is not None:
            yield ready

    return (rows.repartition("node", "i", "j").sortWithinPartitions("node", "i", "j")
            .mapInArrow(search, "row long, root long, links long"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): each vertex ``row`` with its component's least vertex ``root``.

    Alternates two steps that attach neighbours to their least common neighbour, until every
    component is a star. Each step is a join with the minimum per vertex.
    """
    edges = materialise(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        large = materialise(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        edges = materialise(small.where("a != b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == state:
            return edges.select(F.col("a").alias("row"), F.col("b").alias("root"))
        state = now


def similar_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", similarity: float = SIMILARITY,
                  words: int = WORDS, recall: float = RECALL) -> DataFrame:
    """Classes of documents connected by similar texts.

    Two texts are linked when the Jaccard similarity of their sets of ``words``-word shingles is
    at least ``similarity``. A text of fewer words is one shingle; one without words is linked
    to none. Returns one row per document: row (a number of its own), doc_id, a, b (hash of the
    text), class_id (the least doc_id of its class), links (other documents it is linked to,
    equal texts included), first (whether it stands for its class: least doc_id, then row).
    """
    sets = materialise(shingle_sets(docs, text, doc_id, words, similarity, runs_needed(recall)), "shingle-sets")
    equal = materialise(sets.where("octet_length(tokens) > 0").groupBy("a", "b").agg(F.min("row").alias("row"), F.count("*").alias("copies")), "equal-texts")
    texts = sets.join(broadcast_if_small(equal.select("row", "copies"), 2_000_000), "row")
    found = materialise(links(texts, similarity), "links")
    roots = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("row").agg(F.sum("links").alias("links"))
    known = materialise(equal.join(counted, "row", "left").join(roots, "row", "left")
                        .select("a", "b", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "row").alias("root")), "text-classes")
    rows = (sets.select("row", "doc_id", "a", "b").join(known, ["a", "b"], "left")
            .select("row", "doc_id", "a", "b", F.coalesce("root", "row").alias("root"),
                    F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("links")))
    firsts = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("least"))
    return (rows.join(firsts, "root")
            .select("row", "doc_id", "a", "b", F.col("least.doc_id").alias("class_id"), "links", (F.col("row") == F.col("least.row")).alias("first")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_texts(read_table(spark, folder, "documents")).select("doc_id", "class_id", "links")


def one_per_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near copies: of each class the one with the least doc_id stays."""
    classes = materialise(similar_texts(docs), "classes")
    keys = classes.groupBy("doc_id", "a", "b").agg(F.max("first").alias("first"), F.count("*").alias("rows"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), *text_key(F.col("text")))
    match = lambda other: keyed.id.eqNullSafe(other.doc_id) & (keyed.a == other.a) & (keyed.b == other.b)
    gone = materialise(keys.where("NOT first OR rows > 1").select("doc_id", "a", "b"), "dropped-keys")
    twice = materialise(keys.where("first AND rows > 1").select("doc_id", "a", "b"), "repeated-keys")
    single = keyed.join(broadcast_if_small(gone, 2_000_000), match(gone), "left_anti").select("row.*")
    repeated = keyed.join(broadcast_if_small(twice), match(twice), "left_semi").dropDuplicates(["id", "a", "b"]).select("row.*")
    return single if twice.isEmpty() else single.unionByName(repeated)
