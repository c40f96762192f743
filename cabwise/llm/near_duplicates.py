"""Group documents whose sets of word shingles are nearly the same."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cabwise.llm.shingle_sets import LinkKeys, parity_sketch, shingle_set
from cabwise.llm.text import read_table, written


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate([np.empty(0, np.int64), *[a.view(np.int64) for a in arrays]])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _postings(keys: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """A list of (key, spare) for each set."""
    lists = _lists([found for found, _ in keys])
    spares = pa.array(np.concatenate([np.empty(0, np.int32), *[spare for _, spare in keys]]))
    return pa.ListArray.from_arrays(lists.offsets, pa.StructArray.from_arrays([lists.values, spares], ["key", "spare"]))


def _with_sets(texts: DataFrame, width: int, columns: dict, fields: list[T.StructField]) -> DataFrame:
    """``texts`` with columns computed from each text's set of shingles, instead of the text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [name for name in batch.schema.names if name != "text"]
            sets = [shingle_set(text.as_py(), width) for text in batch.column("text")]
            arrays = [batch.column(name) for name in kept] + [make(sets) for make in columns.values()]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *columns])

    schema = T.StructType([f for f in texts.schema.fields if f.name != "text"] + fields)
    return texts.mapInArrow(compute, schema)


def _node(shingles: np.ndarray) -> int:
    """A 64-bit name for a set."""
    total = int(shingles.sum(dtype=np.uint64)) + 0x9E3779B97F4A7C15 * len(shingles)
    mixed = (total ^ int(np.bitwise_xor.reduce(shingles * np.uint64(0xBF58476D1CE4E5B9)))) % (1 << 64)
    return mixed - (1 << 63)


def _may_link(left: str, right: str, percent: int) -> Column:
    """Whether sizes and parity sketches leave room for a link; never false for linked sets.

    Sets close enough in size to be linked have sketches of one width, or one of twice the other's.
    """
    a, b = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    x, y = F.col(f"{left}.sketch"), F.col(f"{right}.sketch")
    differ = lambda x, y: F.zip_with(x, y, lambda v, w: v.bitwiseXOR(w))
    half = lambda x: (F.size(x) / 2).cast("int")
    folded = lambda x: differ(F.slice(x, 1, half(x)), F.slice(x, half(x) + 1, half(x)))
    bits = (
        F.when(F.size(x) > F.size(y), differ(folded(x), y))
        .when(F.size(x) < F.size(y), differ(x, folded(y)))
        .otherwise(differ(x, y))
    )
    n_bits = F.aggregate(bits, F.lit(0), lambda total, word: total + F.bit_count(word))
    close = (100 * a >= percent * b) & (100 * b >= percent * a)
    return close & (n_bits * (100 + percent) <= (a + b) * (100 - percent))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have ``percent`` of their union in common."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("in_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("in_b"))
    common = F.size(F.array_intersect("in_a", "in_b"))
    total = F.size("in_a") + F.size("in_b")
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * (total - common)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the least node it can reach.

    Each round links every node to the least neighbour of its larger
    neighbours, then of its smaller ones, until each component is a star
    around its least node.  A round's links are written before the next, and
    their number never grows.
    """
    least = lambda df: df.groupBy("a").agg(F.min("b").alias("least"))
    stars = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = least(both).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = written(large, "links")
        small = large.join(least(large), "a")
        stars = (
            small.where("b != least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(small.select("a", F.col("least").alias("b")))
            .distinct()
        )
        stars = written(stars, "links")
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _galaxies(postings: DataFrame) -> DataFrame:
    """(leader, node): the sets that share a key, gathered around the best connected one.

    Two sets that share a key share its leader.  Near copies of one text share
    most of their keys, so they meet at a few leaders instead of at every key.
    Each set first leaves out its ``spare`` most frequent keys, see :class:`LinkKeys`.
    """
    on_key = Window.partitionBy("key")
    several = F.min("node").over(on_key) < F.max("node").over(on_key)
    shared = (
        postings.withColumns({"several": several, "n": F.count("*").over(on_key)})
        .where("several")
        .select("key", "node", "spare", "n")
        .distinct()
    )
    most_frequent = Window.partitionBy("node", F.col("key").bitwiseAND(63)).orderBy(F.desc("n"), "key")
    kept = shared.withColumn("place", F.row_number().over(most_frequent)).where("place > spare").select("key", "node", "n")
    shared = written(kept, "shared-keys")
    # Written, so that the join below can split a set with very many keys over several tasks.
    known = written(shared.groupBy("node").agg(F.sum("n").alias("n")), "known-sets")
    leader = F.max(F.struct("n", "node")).over(on_key)["node"]
    gathered = shared.select("key", "node").join(known, "node").select(leader.alias("leader"), "node", several.alias("several"))
    return gathered.where("several").select("leader", "node").distinct()


def group_near_duplicates(docs: DataFrame, percent: int = 85, words: int = 4) -> DataFrame:
    """(doc_id, version, n_shingles, component_id, root) for every row of ``docs``.

    A document is the set of its runs of ``words`` words; a shorter text is one
    run.  Words stand between whitespace and A-Z count as a-z.  Two documents
    are linked if ``percent`` (50 or more) of all their runs are common to both.
    ``component_id`` is the least doc_id that links lead to, the document's own
    included.

    Texts without words, null ones included, have no runs and no links.  Rows
    with a null doc_id link others but never name a component.  Components whose
    documents have no doc_id, or share one, differ in ``root``, which is null
    for texts without words.  Repeated rows are in one component.  ``version`` is ``xxhash64`` of the text.  Other
    columns are ignored.  An empty table gives an empty table.  Sets are told
    apart by 64-bit names.

    Equal sets count as one from the start.  :class:`LinkKeys` brings together
    the sets that may be linked.  In a first step each is compared with the
    leaders of its keys, which joins the bulk of a large group of near copies
    without listing its pairs.  In a second step only sets that are still in
    different components are compared with each other.
    """
    if percent < 50:
        raise ValueError("percent must be at least 50")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("version"), text.cast("binary").alias("text"))
    long = lambda name: T.StructField(name, T.LongType())
    longs = lambda name: T.StructField(name, T.ArrayType(T.LongType()))
    named = {"node": lambda sets: pa.array([_node(s) if len(s) else None for s in sets], pa.int64())}
    keys = LinkKeys(percent)

    profile = _with_sets(
        texts,
        words,
        named | {"n_shingles": lambda sets: pa.array([len(s) for s in sets], pa.int64()), "sketch": lambda sets: _lists([parity_sketch(s) for s in sets])},
        [long("node"), long("n_shingles"), longs("sketch")],
    )
    profile = written(profile, "document-sets")
    postings = T.StructField("keys", T.ArrayType(T.StructType([long("key"), T.StructField("spare", T.IntegerType())])))
    keyed = _with_sets(texts.select("text"), words, named | {"keys": lambda sets: _postings([keys.with_spares(s) for s in sets])}, [long("node"), postings])
    galaxies = _galaxies(keyed.select("node", F.inline("keys")))

    nodes = profile.where("node is not null").dropDuplicates(["node"])
    members = written(galaxies.join(nodes.select("node", "n_shingles", "sketch"), "node"), "near-sets")
    may_link = _may_link("x", "y", percent)
    same_leader = F.col("x.leader") == F.col("y.leader")
    x, y = members.alias("x"), members.alias("y")
    near = written(x.join(y, same_leader & (F.col("x.node") != F.col("y.node")) & may_link, "left_semi"), "near-sets")

    wanted = nodes.join(near.select("node").distinct(), "node", "left_semi").select("version").distinct()
    chosen = texts.join(written(wanted, "near-texts"), "version", "left_semi").select("text")
    sets = _with_sets(chosen, words, named | {"shingles": _lists}, [long("node"), longs("shingles")])
    sets = written(sets.dropDuplicates(["node"]), "near-shingles")

    x, y = near.alias("x"), near.alias("y")
    centres = near.where("node = leader").alias("y")
    first = x.join(centres, same_leader & (F.col("x.node") != F.col("y.node")) & may_link)
    pairs = lambda df: df.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    links = written(_links(pairs(first), sets, percent), "near-links")
    joined = near.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    joined = written(joined, "near-sets")
    x, y = joined.alias("x"), joined.alias("y")
    apart = (F.col("x.root") != F.col("y.root")) & (F.col("x.node") < F.col("y.node"))
    links = links.unionByName(_links(pairs(x.join(y, same_leader & apart & may_link)), sets, percent))

    own = profile.drop("sketch").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = own.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return own.join(least, "root", "left").select(
        "doc_id", "version", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "root"
    )


def keep_one_of_each(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """The rows of ``docs`` without near duplicates, with all their columns.

    Of each component the document with the least doc_id stays, and of those
    that share it the one with the least hash.  Rows equal in doc_id and text are
    one document and stay together.  Texts without words all stay.
    """
    groups = written(group_near_duplicates(docs, percent, words), "near-groups")
    rest = groups.where("n_shingles > 0")
    first = rest.groupBy("root").agg(F.min(F.struct("doc_id", "version")).alias("first"))
    gone = (
        rest.alias("g")
        .join(first.alias("f"), "root")
        .where(~F.struct("g.doc_id", "g.version").eqNullSafe(F.col("first")))
        .select("g.doc_id", "g.version")
        .distinct()
        .alias("gone")
    )
    row = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")).alias("own")
    same = F.col("own.doc_id").eqNullSafe(F.col("gone.doc_id")) & (F.col("own.version") == F.col("gone.version"))
    return row.join(gone, same, "left_anti").select("row.*")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return group_near_duplicates(read_table(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id")
