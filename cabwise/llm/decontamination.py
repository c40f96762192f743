"""Find documents that contain the items of a benchmark."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.text import bind, hashed_windows, read_table, terms, written


def _shingles(text: Column, widths: Iterable[int]) -> Column:
    """The distinct runs of so many words, for each of the widths."""
    return bind(terms(text), lambda found: F.array_distinct(F.concat(*[hashed_windows(found, width) for width in widths])))


def _signatures(items: DataFrame, threshold: float) -> DataFrame:
    """(item_id, item, shingle): a bottom-k MinHash signature of every item.

    Items are partitioned by size, each partition twice as wide as the one
    before.  Its largest size sets k: so many of the smallest hashes that a
    document with ``threshold`` of the item's shingles holds at least one.
    """
    most = F.pow(2.0, F.floor(F.log2("n_shingles")) + 1) - 1
    k = F.least(F.floor(F.round(most * (1 - threshold), 6)) + 1, F.col("n_shingles")).cast("int")
    return items.select("item_id", "item", F.explode(F.slice(F.sort_array("shingles"), 1, k)).alias("shingle"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """(doc_id, version, item_id, containment): documents that hold most of an item.

    ``containment`` is the share of the item's distinct ``words``-word shingles
    that the document has, at least ``threshold``.  Words are compared without
    punctuation and with A-Z in lower case.  ``version`` is ``xxhash64`` of the
    text, which tells apart rows that share a doc_id.

    An item of fewer than ``words`` words is one run of its own length.  Items
    without words, null ones included, are never found.  Repeated rows are
    reported once.  Other columns are ignored.  If either table is empty, so is
    the result.

    A document's size plays no part in the search: it is an item that must be
    contained, so one matching hash of the item's signature makes a candidate.
    Only candidates are read again and compared in full.  No signature hash
    lies above the largest one, so larger hashes are dropped before the join.
    """
    width = F.least(F.size(terms(F.col("text"))), F.lit(words))
    items = benchmark.select("item_id", "text", width.alias("width")).where("width > 0")
    own_width = F.coalesce(*[F.when(F.col("width") == n, _shingles(F.col("text"), [n])) for n in range(1, words + 1)])
    items = items.select("item_id", "width", own_width.alias("shingles"))
    items = items.select("item_id", F.xxhash64("shingles").alias("item"), "width", "shingles", F.size("shingles").alias("n_shingles"))
    items = written(items.dropDuplicates(["item_id", "item"]), "benchmark-items")
    signatures = written(_signatures(items, threshold), "benchmark-signatures")
    largest = signatures.agg(F.max("shingle")).first()[0]
    widths = sorted(row.width for row in items.select("width").distinct().collect()) or [words]

    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))
    exploded = lambda df: df.select("doc_id", "version", F.explode(_shingles(F.col("text"), widths)).alias("shingle"))
    candidates = (
        exploded(own)
        .where(F.col("shingle") <= F.lit(largest))
        .join(signatures, "shingle")
        .select("doc_id", "version")
        .distinct()
    )
    candidates = written(candidates, "leak-candidates")
    same = F.col("o.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("o.version") == F.col("c.version"))
    read_again = exploded(own.alias("o").join(candidates.alias("c"), same, "left_semi"))
    wanted = items.select("item_id", "item", "n_shingles", F.explode("shingles").alias("shingle"))
    return (
        read_again.join(wanted, "shingle")
        .groupBy("doc_id", "version", "item_id", "item", "n_shingles")
        .agg((F.count_distinct("shingle") / F.col("n_shingles")).alias("containment"))
        .where(F.col("containment") >= threshold)
        .select("doc_id", "version", "item_id", "containment")
    )


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame, words: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    Items of fewer than ``words`` words are passed over: a document that holds
    an ordinary phrase has not leaked the benchmark.
    """
    telling = benchmark.where(F.size(terms(F.col("text"))) >= words)
    leaks = written(find_leaks(docs, telling, words=words).select("doc_id", "version"), "leaked-documents").distinct()
    row = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"))
    same = F.col("o.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.col("o.version") == F.col("l.version"))
    return row.alias("o").join(leaks.alias("l"), same, "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them."""
    leaks = find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return leaks.select("doc_id", "item_id", "containment")
