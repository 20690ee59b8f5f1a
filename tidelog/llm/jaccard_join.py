"""Near-duplicate documents: a Jaccard join over word five-grams by chosen paths.

Two documents are linked if at least 0.8 of the five-grams of both are in both.
Comparing all pairs is out of the question, so documents are split into buckets whose members
share tokens.  A bucket that is still large is split again by another token, and again;
small buckets are compared in full.  A token is one of 64 minimum hashes of a document, which
two documents share as often as they share five-grams.  One split can part a similar pair, so it is
repeated in eight independent runs, each branching into three when it goes deeper.  They miss about
three of a million pairs at the threshold, and among thousands of similar documents, where a run takes one more token
for all, three of ten thousand.

Buckets are compared by their minimum hashes with a margin, and only say which documents could belong together.
Within such a group all pairs are then measured exactly, on the full five-grams.  Groups of
thousands are compared in square tiles, each a task's worth.  Documents with the very
same five-grams are one set from the start, however many copies there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.line_runs import identity
from tidelog.llm.tables import map_slices, read_table
from tidelog.llm.words import find_words, gram_hashes, mix, repeats
from tidelog.operators.components import components
from tidelog.session import checkpoint_root

SHINGLE = 5
LEAST = 0.8
TOKENS = 64
MARGIN = 0.2  # an estimate from 64 tokens is off by more than this once in 30,000 times
RUNS, BRANCHES, DEPTH = 8, 3, 3
SMALL = 200  # members up to which a bucket is compared rather than split
TILE = 1000  # documents on each side of a comparison

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, TOKENS, dtype=np.uint64) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each different five-gram, in order of the texts.  A shorter text is one gram as a whole."""
    words = find_words(texts)
    at, value = gram_hashes(words, SHINGLE)
    doc = words.doc[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE - 1):
        more = words.counts[short] > k
        whole[more] = mix(whole[more] + words.hash[words.first[short[more]] + k])
    at = np.searchsorted(doc, short)
    doc, value = np.insert(doc, at, short), np.insert(value, at, whole)
    first = ~repeats(doc, value)[1]
    return doc[first], value[first]


def features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: doc (its identity), id, group (equal for equal sets of five-grams, null without any) and its tokens."""
    rows = docs.select(identity(id_col, text_col).alias("doc"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, value = shingles(batch.column("text"))
        full, first = np.unique(doc, return_index=True)
        group = np.zeros(batch.num_rows, np.uint64)
        tokens = np.zeros((len(full), TOKENS), np.uint32)
        if len(full):
            group[full] = np.add.reduceat(mix(value), first)
            for k, factor in enumerate(_FACTORS):
                tokens[:, k] = np.minimum.reduceat((value * factor >> np.uint64(32)).astype(np.uint32), first)
        missing = np.ones(batch.num_rows, bool)
        missing[full] = False
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(full, np.arange(batch.num_rows + 1)).astype(np.int32) * TOKENS), pa.array(tokens.view(np.int32).ravel()))
        return pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("id"), pa.array(group.view(np.int64), mask=missing), lists], ["doc", "id", "group", "tokens"])

    return map_slices(rows, one, "doc long, id long, group long, tokens array<int>")


def tiles(rows: DataFrame, key: str, member: str, size: str) -> DataFrame:
    """Rows dealt to comparisons (column tile) of about TILE members on each side.

    Members of a key are dealt to sides.  Each side has a tile of its own, and each two sides have one for the pairs ``across``.
    """
    n = F.ceil(F.col(size) / TILE).cast("int")
    own = F.pmod(F.xxhash64(F.col(member), F.lit(1)), F.col("_n")).cast("int")
    dealt = rows.withColumn("_n", n).withColumn("_own", own)
    with_other = F.explode(F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda o: F.struct(F.least("_own", o).alias("x"), F.greatest("_own", o).alias("y"))))
    return dealt.withColumn("_pair", with_other).withColumn("tile", F.xxhash64(key, "_pair.x", "_pair.y")).withColumn("across", F.expr("_pair.x < _pair.y")).drop("_n", "_own", "_pair")


def roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links: the first member that each is connected with."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(label)).min(1)
        now = np.minimum(label, least)
        now = np.minimum(now, now[now])
        if (now == label).all():
            return label
        label = now


def _groups(key: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(key, kind="stable")
    cut = np.flatnonzero(np.diff(key[order])) + 1
    return [g for g in np.split(order, cut) if len(g) > 1]


def bucket_edges(table: pa.Table) -> pa.Table:
    """Edges (a, b) that connect the members of each tile whose tokens agree well enough."""
    member = table.column("group").to_numpy()
    tokens = table.column("tokens").combine_chunks().values.to_numpy().reshape(-1, TOKENS)
    a, b = [], []
    for rows in _groups(table.column("tile").to_numpy()):
        if len(rows) == 2:
            if (tokens[rows[0]] == tokens[rows[1]]).mean() >= LEAST - MARGIN:
                a.append(member[rows[:1]])
                b.append(member[rows[1:]])
            continue
        own = np.ascontiguousarray(tokens[rows].T)
        equal = np.zeros((len(rows), len(rows)), np.uint8)
        for column in own:
            equal += column[:, None] == column
        root = roots(equal >= (LEAST - MARGIN) * TOKENS)
        moved = np.flatnonzero(root != np.arange(len(rows)))
        a.append(member[rows[moved]])
        b.append(member[rows[root[moved]]])
    return pa.table({"a": np.concatenate([np.zeros(0, np.int64), *a]), "b": np.concatenate([np.zeros(0, np.int64), *b])})


def next_key(branch: int) -> Column:
    """The key of a document's next bucket: a token chosen by the key so far, so all members choose alike."""
    token = F.pmod(F.xxhash64("key", F.lit(branch)), F.lit(TOKENS)).cast("int")
    return F.xxhash64("key", F.lit(branch), F.element_at("tokens", token + 1))


def with_size(rows: DataFrame) -> DataFrame:
    """``rows`` of buckets with two or more members, and that number."""
    return rows.join(rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")


def buckets(sets: DataFrame) -> DataFrame:
    """Rows (key, group, size) of all buckets to compare, from all runs and depths of the splitting.

    A large bucket that one more token hardly divides is full of similar documents already: what that
    token leaves together is compared, and only the others are split on.
    """
    spread = F.array(*(F.xxhash64(F.lit(r), F.element_at("tokens", 1 + r * (TOKENS // RUNS))) for r in range(RUNS)))
    level = with_size(sets.select("group", F.explode(spread).alias("key"))).checkpoint()
    found = level.where(F.col("size") <= SMALL)
    for _ in range(DEPTH - 1):
        large = level.where(F.col("size") > SMALL).join(sets.select("group", "tokens"), "group")
        tried = large.select("group", "key", F.col("size").alias("before"), "tokens", next_key(0).alias("next"))
        sizes = tried.groupBy("next").agg(F.count("*").alias("size"))
        tried = tried.join(sizes, "next").withColumn("alike", F.col("size") >= F.col("before") / 2)
        others = tried.where("not alike").select("group", F.explode(F.array(*(next_key(k) for k in range(BRANCHES)))).alias("key"))
        found = found.unionByName(tried.where("alike").select(F.col("next").alias("key"), "group", "size"))
        level = with_size(others).checkpoint()
        found = found.unionByName(level.where(F.col("size") <= SMALL))
    return found.unionByName(level.where(F.col("size") > SMALL))


def candidate_edges(sets: DataFrame, parts: int) -> DataFrame:
    """Edges between sets that could be similar."""
    dealt = tiles(buckets(sets), "key", "group", "size").select("tile", "group").join(sets.select("group", "tokens"), "group")
    return dealt.groupBy(F.pmod("tile", F.lit(parts)).alias("part")).applyInArrow(bucket_edges, "a long, b long")


def exact_links(table: pa.Table) -> pa.Table:
    """All links within each tile, exactly: per set how many documents it is linked to there, and one it is connected with."""
    member, copies = table.column("group").to_numpy(), table.column("copies").to_numpy()
    side, across = table.column("side").to_numpy(), table.column("across").to_numpy()
    sets = [np.frombuffer(x.as_buffer(), "<u4") for x in table.column("grams")]
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for rows in _groups(table.column("tile").to_numpy()):
        size = np.array([len(sets[i]) for i in rows])
        common = np.zeros((len(rows), len(rows)), np.float32)
        if len(rows) == 2:
            common[0, 1] = common[1, 0] = len(np.intersect1d(sets[rows[0]], sets[rows[1]], assume_unique=True))
        else:
            gram, column, times = np.unique(np.concatenate([sets[i] for i in rows]), return_inverse=True, return_counts=True)
            row = np.repeat(np.arange(len(rows)), size)
            use = times[column] > 1
            row, column = row[use], (np.cumsum(times > 1) - 1)[column[use]]
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
                i, j = np.searchsorted(column, (lo, lo + 4096))
                has = np.zeros((len(rows), 4096), np.float32)
                has[row[i:j], column[i:j] - lo] = 1
                common += has @ has.T
        linked = common >= LEAST * (size[:, None] + size - common) - 1e-3
        np.fill_diagonal(linked, False)
        root = roots(linked)
        if across[rows[0]]:  # pairs within a side count in that side's own tile
            linked &= side[rows][:, None] != side[rows]
        out.append((member[rows], linked @ copies[rows], member[rows[root]]))
    a, n, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*out, strict=True) if out else ((), (), ())))
    return pa.table({"a": a, "n": n.astype(np.int64), "b": b})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc (its identity), id, root (equal within a class, null for a document without words) and n_links.

    A class holds all documents connected by links, ``n_links`` counts the other documents that one is linked to, copies included.
    Rows equal in id and text count as one document each, and are linked like other copies.
    """
    checkpoint_root(docs.sparkSession)
    known = features(docs, id_col, text_col).checkpoint()
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), known.rdd.getNumPartitions())
    sets = known.where("group is not null").groupBy("group").agg(F.count("*").alias("copies"), F.min("doc").alias("doc"), F.first("tokens").alias("tokens")).checkpoint()
    near = components(candidate_edges(sets, parts))
    sizes = near.groupBy("root").agg(F.count("*").alias("size"))
    wanted = near.join(sizes, "root").join(sets.select(F.col("group").alias("node"), "copies", "doc"), "node").select("doc", "root", "size", "copies", F.col("node").alias("group"))
    texts = docs.select(identity(id_col, text_col).alias("doc"), F.col(text_col).alias("text")).join(wanted, "doc")

    def grams(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, value = shingles(batch.column("text"))
        cut = np.searchsorted(doc, np.arange(1, batch.num_rows))
        found = [np.unique(x.astype(np.uint32)).tobytes() for x in np.split(value, cut)]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("group", "root", "size", "copies")), pa.array(found, pa.binary())], ["group", "root", "size", "copies", "grams"])

    measured = map_slices(texts, grams, "group long, root long, size long, copies long, grams binary").dropDuplicates(["group"])
    side = F.pmod(F.xxhash64("group", F.lit(1)), F.ceil(F.col("size") / TILE)).cast("int").alias("side")
    dealt = tiles(measured, "root", "group", "size").select("tile", "across", "group", "copies", "grams", side)
    links = dealt.groupBy(F.pmod("tile", F.lit(parts)).alias("part")).applyInArrow(exact_links, "a long, n long, b long").checkpoint()
    classes = components(links.select("a", "b")).select(F.col("node").alias("group"), "root")
    counts = links.groupBy(F.col("a").alias("group")).agg(F.sum("n").alias("linked"))
    about = sets.select("group", "copies").join(counts, "group", "left").join(classes, "group", "left")
    about = about.select("group", F.coalesce("root", "group").alias("root"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return known.select("doc", "id", "group").join(about, "group", "left").select("doc", "id", "root", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near-duplicates: the one with the smallest id.  Documents without words all stay, once each."""
    found = near_duplicates(docs, id_col, text_col)
    first = found.where("root is not null").groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "doc")).alias("first"))
    kept = first.select("first.doc").unionAll(found.where("root is null").select("doc")).distinct()
    rows = docs.select(identity(id_col, text_col).alias("doc"), F.struct("*").alias("row"))
    return rows.join(kept, "doc", "left_semi").dropDuplicates(["doc"]).select("row.*")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of its class of near-duplicates and its number of links."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    least = found.where("root is not null").groupBy("root").agg(F.min("id").alias("class_id"))
    return found.join(least, "root", "left").select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"), "n_links")
