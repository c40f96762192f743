"""Drop lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.text import WHITESPACE, bind, fingerprint, lower_ascii, read_table, written


def _keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, version, at, line) for every line long enough to be compared.

    ``version`` tells apart rows that share a doc_id but not their text.
    """
    key = lambda line: bind(
        lower_ascii(F.btrim(line, F.lit(WHITESPACE))),
        lambda k: F.when(F.length(k) >= min_chars, fingerprint(k)),
    )
    text = F.coalesce("text", F.lit(""))
    lines = F.posexplode(F.transform(F.split(text, "\n"), key)).alias("at", "line")
    return docs.select("doc_id", F.xxhash64(text).alias("version"), lines).where("line is not null")


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): documents without the lines they share.

    Lines are compared without surrounding whitespace and with A-Z in lower
    case.  A line of at least ``min_chars`` characters that stands in at least
    ``min_docs`` documents is dropped from all of them except the one with the
    largest doc_id.  The other lines stay as they are, in order.

    Null text counts as one empty line.  Rows with the same doc_id count as one
    document, and so do all rows whose doc_id is null.  Other columns of
    ``docs`` are ignored.  An empty table gives an empty table.

    Lines are counted per document first, then per line, so a line found in
    every document is summed where it is read.  The join that marks shared
    lines starts from a written table, which lets adaptive execution split a
    line that stands in a large part of the corpus over many tasks.
    """
    lines = _keyed_lines(docs, min_chars)
    shared = (
        lines.groupBy("line", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("line")
        .agg(F.count("one").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("line", "keeper")
    )
    dropped = (
        lines.join(written(shared, "shared-lines"), "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("at").alias("dropped"))
    )
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version")).alias("own")
    dropped = dropped.alias("gone")
    same = F.col("own.doc_id").eqNullSafe(F.col("gone.doc_id")) & (F.col("own.version") == F.col("gone.version"))
    kept = bind(
        F.split("own.text", "\n"),
        lambda all_lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("gone.dropped")),
                lambda at: F.get(all_lines, at),
            ),
            "\n",
        ),
    )
    return own.join(dropped, same, "left").select(
        "own.doc_id",
        F.when(F.col("gone.dropped").isNull(), F.col("own.text")).otherwise(kept).alias("text"),
        F.size(F.split("own.text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone.dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def shared_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many lines it has and loses, and a digest of what is left."""
    kept = drop_shared_lines(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
