"""Near copies of documents: a Jaccard join of word shingles with adaptive
multi-match prefixes.

Two sets that are similar enough share several of their first elements in any
common order.  Rare shingles come first.  A document whose first shingles are
frequent would meet many candidates, so its prefix is lengthened and a partner
must share correspondingly more of it.  Documents that share enough, directly
or through others, form a family; only inside families are whole sets compared,
in blocks of bounded size, and only the links that connect a block's documents
leave a task."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibmatch.operators.components import components
from bibmatch.llm.wordcache import numbered, text_slices
from bibmatch.sources.storage import materialize, new_run_dir
from bibmatch.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PAIRED = 32  # a prefix shingle of more documents joins them as a family at once
MOST_MATCHES = 6  # shared prefix shingles asked for at most
SLOTS = 1 << 20  # of document ids that are in a family
BLOCK = 1024  # documents on either side of a comparison



def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its runs of ``size``
    words, A-Z in lower case; of all its words if it has fewer; none without
    words."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    words, distinct, counts = numbered(pieces)
    hashes = hash_array(distinct, categorize=False)[words]
    sets, ends = [], np.cumsum(counts).tolist()
    for count, end in zip(counts.tolist(), ends):
        own = hashes[end - count:end]
        n = max(1, count - size + 1) if count else 0
        mixed = np.zeros(n, np.uint64)
        for k in range(min(size, count)):
            mixed = (mixed ^ own[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        sets.append(np.unique(mixed))
    return sets


def shingles(text: str, size: int) -> np.ndarray:
    return shingle_sets([text], size)[0]


def overlap_needed(n, percent: int):
    """The least number of elements that a set of ``n`` shares with any set whose
    Jaccard similarity to it is ``percent`` or more."""
    return -(-n * percent // 100)


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document ``n_shingles``, a digest of its set, and in ``tokens`` the
    smallest hashes: those of a fixed share of all shingles (``n_ranked``), and
    more where these are fewer than the longest prefix."""
    # Twice what a prefix needs, so it has room to leave out frequent shingles.
    share = np.uint64(min(2**64 - 1, 2 * (100 - percent) * 2**64 // 100))

    def run(batches):
        for batch in batches:
            for first, texts in text_slices(batch, "text"):
                sets = shingle_sets(texts, size)
                ranked = [int(np.searchsorted(s, share)) for s in sets]
                tokens = [s[:max(n, len(s) - overlap_needed(len(s), percent) + MOST_MATCHES)].view(np.int64) for s, n in zip(sets, ranked)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array(ranked, pa.int64()), pa.array(tokens, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "n_ranked", "tokens"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, n_ranked long, tokens array<long>")


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``prefix`` and ``matches``, how many shingles of
    it a partner must share.  ``plain`` marks the shingles of the prefix without
    its lengthening, of which a partner shares one with its own plain ones;
    ``frequent`` counts those that more than ``PAIRED`` documents may hold.

    All documents order their shingles alike: the ranked share by the number of
    documents that hold them, then the rest by hash.  Shingles of one document
    take their places in the order but are left out of ``prefix``, as they
    match nothing; so are documents whose plain prefix has no others."""
    # Only a shingle past the ranked share needs its place.
    place = F.when(F.col("at") >= F.col("n_ranked"), F.col("at"))
    tokens = sets.select("doc_id", "n_ranked", F.posexplode("tokens").alias("at", "token")).select("doc_id", "token", place.alias("at"))
    held = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    shared = tokens.join(held, "token").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("at").isNull(), F.struct("held", "token")))).alias("ranked"),
        F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "token"))).alias("late"),
    )
    rows = shared.join(sets.select("doc_id", "n_shingles", "n_ranked"), "doc_id")
    needed = F.ceil(F.col("n_shingles") * percent / 100)
    single = F.col("n_ranked") - F.size("ranked")
    rows = rows.select("*", needed.alias("needed"), (F.col("n_shingles") - needed).alias("base"), single.alias("single"))
    # The expected number of candidates decides how much longer it gets.
    first = F.slice("ranked", F.lit(1), F.greatest(F.lit(0), F.col("base") + 1 - F.col("single")).cast("int"))
    cost = F.aggregate(first, F.lit(0).cast("long"), lambda total, t: total + t["held"]) / (F.col("base") + 1)
    matches = F.least("needed", F.when(cost < 1, 3).when(cost < 16, 4).otherwise(MOST_MATCHES)).cast("int")
    rows = rows.withColumn("matches", matches).withColumn("length", F.col("base") + F.col("matches"))
    early = F.slice("ranked", F.lit(1), F.greatest(F.lit(0), F.col("length") - F.col("single")).cast("int"))
    late = F.filter("late", lambda t: t["at"] < F.col("length"))
    rows = rows.select("*", early.alias("early"), late.alias("after"))
    plain = F.greatest(F.lit(0), F.col("base") + 1 - F.col("single"))
    is_plain = F.concat(F.transform("early", lambda t, i: i < plain), F.transform("after", lambda t: t["at"] <= F.col("base")))
    tokens = F.concat(F.transform("early", lambda t: t["token"]), F.transform("after", lambda t: t["token"]))
    rows = rows.select(
        "doc_id", "n_shingles", "matches", is_plain.alias("plain"), tokens.alias("prefix"),
        (F.size(F.filter("early", lambda t: t["held"] > PAIRED)) + F.size("after")).alias("frequent"),
    )
    # A small set is only similar to equal ones.
    return rows.filter(F.exists("plain", lambda p: p) & (F.col("n_shingles") * 100 >= (F.col("n_shingles") + 1) * percent))


def candidates(found: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` between documents that share enough of their prefixes.
    A shingle that more than ``PAIRED`` documents hold is not paired: it counts as
    shared, and where it is in the plain prefix of documents, it links each to
    the first of them."""
    postings = found.select("doc_id", "n_shingles", "matches", "frequent", F.explode(F.arrays_zip("prefix", "plain")).alias("p"))
    postings = postings.select(F.col("p.prefix").alias("token"), F.col("p.plain").alias("plain"), "doc_id", "n_shingles", "matches", "frequent")
    lists = postings.groupBy("token").agg(F.count(F.lit(1)).alias("size"), F.min(F.when(F.col("plain"), F.col("doc_id"))).alias("hub")).filter("size > 1")
    listed = postings.join(lists, "token")
    families = listed.filter((F.col("size") > PAIRED) & F.col("plain")).select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    short = listed.filter(F.col("size") <= PAIRED)
    one, other = (short.select("token", F.struct("doc_id", "n_shingles", "matches", "frequent").alias(side)) for side in "xy")
    near = F.least("x.n_shingles", "y.n_shingles") * 100 >= F.greatest("x.n_shingles", "y.n_shingles") * percent
    met = one.join(other, "token").filter((F.col("x.doc_id") > F.col("y.doc_id")) & near)
    pairs = met.groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"), F.min(F.least("x.matches", "y.matches") - F.least("x.frequent", "y.frequent")).alias("need")
    )
    return pairs.filter("shared >= need").select("a", "b").unionByName(families)


def _linked(sets: list[np.ndarray], left: int, similar) -> np.ndarray:
    """For each set the first set it is connected with, where ``similar`` tells
    from the numbers of common elements which sets link.  With two blocks, sets
    before ``left`` are compared with those after it only."""
    root = np.arange(len(sets))
    _, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(root, [len(s) for s in sets])
    # Elements of a single set match nothing.
    number = np.cumsum(counts > 1) - 1
    shared = counts[where] > 1
    where, owner = number[where[shared]], owner[shared]
    order = np.argsort(where, kind="stable")
    where, owner = where[order], owner[order]
    rows, columns = (slice(0, left), slice(left, None)) if left < len(sets) else (slice(None), slice(None))
    common = np.zeros((len(root[rows]), len(root[columns])), np.float32)
    for a in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        s = slice(*np.searchsorted(where, [a, a + 4096]))
        holds = np.zeros((len(sets), min(4096, int(number[-1]) + 1 - a)), np.float32)
        holds[owner[s], where[s] - a] = 1
        common += holds[rows] @ holds[columns].T
    x, y = np.nonzero(similar(common, rows, columns))
    y = y + (columns.start or 0)
    while True:  # smallest root over links, then over roots
        before = root.copy()
        np.minimum.at(root, x, before[y])
        np.minimum.at(root, y, before[x])
        root = root[root]
        if (root == before).all():
            return root


def meeting_blocks(members: DataFrame) -> DataFrame:
    """Deal the members (``doc_id``) of each ``family`` into blocks, and repeat
    each member for every pair of blocks (``low``, ``high``) it belongs to, so
    that each pair of members meets and no group exceeds two blocks."""
    sizes = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # A member meets every block of its family once, its own included.
    meets = members.select("doc_id", "family", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return meets.select("doc_id", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block")


def _compare(docs: DataFrame, families: DataFrame, set_of, test_of) -> DataFrame:
    """Compare all documents of each family, block by block, and return edges
    that connect those that link.  ``set_of(row)`` gives the set of a row of
    ``docs``, ``test_of(rows)`` the test for ``_linked``."""
    meets = meeting_blocks(families.select(F.col("node").alias("doc_id"), F.col("root").alias("family")))

    def compare(batches):
        group, rows = None, []

        def close():
            rows.sort(key=lambda r: r[0]["block"])
            left = sum(r[0]["block"] == group[1] for r in rows) if group and group[1] != group[2] else len(rows)
            if len(rows) > 1 and left:
                ids = np.array([r[0]["doc_id"] for r in rows])
                root = _linked([r[1] for r in rows], left, test_of(rows))
                joined = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[root[joined]])], ["a", "b"])

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    key = (row["family"], row["low"], row["high"])
                    if key != group:
                        yield from close()
                        group, rows = key, []
                    found = set_of(row)
                    rows.append(({"doc_id": row["doc_id"], "block": row["block"], "matches": row.get("matches"), "n": row.get("n_shingles", len(found))}, found))
        yield from close()

    # ``meets`` grows with the documents: never broadcast.
    grouped = docs.join(meets.hint("merge"), "doc_id").repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
    return grouped.mapInArrow(compare, "a long, b long")


def _members(docs: DataFrame, families: DataFrame) -> DataFrame:
    """``docs`` without most of those outside all families, whose texts need not
    be shuffled.  At most ``SLOTS`` numbers are broadcast."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SLOTS)).alias("slot")
    slots = families.select(slot("node")).distinct()
    return docs.select("*", slot("doc_id")).join(F.broadcast(slots), "slot", "left_semi").drop("slot")


def _prefix_test(percent: int):
    """Sets can only be similar if they differ little in size and share enough of
    their prefixes."""

    def test_of(rows):
        n, need = np.array([r[0]["n"] for r in rows]), np.array([r[0]["matches"] for r in rows])

        def similar(common, x, y):
            near = np.minimum.outer(n[x], n[y]) * 100 >= np.maximum.outer(n[x], n[y]) * percent
            return near & (common >= np.minimum.outer(need[x], need[y]))

        return similar

    return test_of


def _jaccard_test(percent: int):
    def test_of(rows):
        n = np.array([r[0]["n"] for r in rows])
        # common / union >= p / 100, without division
        return lambda common, x, y: (100 + percent) * common.astype(np.int64) >= percent * np.add.outer(n[x], n[y])

    return test_of


def near_copy_classes(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that the
    document is connected to by links, itself included.  Documents link when
    the Jaccard similarity of their shingle sets is ``percent`` or more.

    Documents without words or text link with nothing.  Rows that repeat an id
    give one row each; rows without an id are left out; an empty table gives an
    empty result."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).filter("doc_id is not null")
    sets = materialize(_sets(docs, size, percent), new_run_dir(spark, "shingles"))
    # Equal sets are one class from the start; its smallest id stands for it.
    of_set = [F.first(c).alias(c) for c in ("n_shingles", "n_ranked", "tokens")]
    same = materialize(sets.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *of_set), new_run_dir(spark, "equal-sets"))
    found = materialize(prefixes(same, percent), new_run_dir(spark, "shingle-prefixes"))
    met = components(candidates(found, percent))
    # Long lists join unlike documents too, so families are first parted by
    # their prefixes; whole texts are compared in what remains together.
    families = components(_compare(found, met, lambda row: np.array(row["prefix"], np.int64), _prefix_test(percent)))
    linked = components(_compare(_members(docs, families), families, lambda row: shingles(row["text"], size), _jaccard_test(percent)))
    class_of = same.join(linked, same["doc_id"] == linked["node"], "left").select("digest", F.coalesce("root", "doc_id").alias("class"))
    class_of = materialize(class_of, new_run_dir(spark, "classes"))
    own = F.when(F.col("n_shingles") > 0, F.col("digest"))
    rows = sets.select("doc_id", "n_shingles", own.alias("digest"))
    return rows.join(class_of, "digest", "left").select("doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each class of near copies (the one with the smallest id),
    columns unchanged; rows without an id stay."""
    classes = near_copy_classes(docs, size, percent)
    extra = classes.filter("component_id <> doc_id").select(F.col("doc_id").alias("_extra")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["_extra"], "left_anti")


def near_copies(spark: SparkSession, data_dir: str, size: int = 4, percent: int = 85) -> DataFrame:
    """The class of near copies of every document."""
    return near_copy_classes(read_table(spark, data_dir, "documents"), size, percent)
