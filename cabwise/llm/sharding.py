"""Cut a corpus into shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.llm.text import read_table, written

#: Bits of a document's code.  One bit less than a long keeps codes positive.
_CODE_BITS = 63


def _coded(docs: DataFrame) -> DataFrame:
    """(row, code, bytes): every row with its hash code and the size of its text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.struct("*").alias("row"),
        F.shiftrightunsigned(F.xxhash64("doc_id", text), 1).alias("code"),
        F.octet_length(text).cast("long").alias("bytes"),
    )


def _prefix(code: Column, bits: Column | int) -> Column:
    """The leading ``bits`` of a code."""
    return F.call_function("shiftright", code, (F.lit(_CODE_BITS) - bits).cast("int"))


def _bucket_table(cells: DataFrame, bits: int, start: int, max_bytes: int) -> DataFrame:
    """(cell, bucket): the shortest prefix of each cell whose codes fit; null if none does.

    Prefixes shorter than ``start`` bits are known to be too large.
    """
    prefixes = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(start), F.lit(bits))).alias("depth")).withColumn(
        "prefix", F.call_function("shiftright", "cell", (F.lit(bits) - F.col("depth")).cast("int"))
    )
    sums = prefixes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
    fits = (F.col("shard_bytes") <= max_bytes) | (F.col("depth") == _CODE_BITS)
    return (
        prefixes.join(sums, ["depth", "prefix"])
        .groupBy("cell")
        .agg(F.min(F.when(fits, F.struct("depth", "prefix", "shard_bytes"))).alias("bucket"))
    )


def split_buckets(coded: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """The directory: per number of leading bits, (cell, bucket) for those cells of codes.

    All codes start in one bucket.  A bucket above ``max_bytes`` splits on its
    next bit; the others stay whole.  Only codes that are equal in every bit can
    leave a bucket too large.

    One pass sums bytes in cells a few bits finer than the average shard, and
    the sums of shorter prefixes follow from these.  A cell that is too large
    itself is cut finer from its own documents.
    """
    total = coded.agg(F.sum("bytes")).first()[0] or 0
    bits = min(_CODE_BITS, math.ceil(math.log2(max(1.0, total / max_bytes))) + 4)
    start, directory = 0, {}
    while True:
        cells = coded.groupBy(_prefix(F.col("code"), bits).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        buckets = written(_bucket_table(cells, bits, start, max_bytes), "shard-directory")
        directory[bits] = buckets.where("bucket is not null")
        too_large = buckets.where("bucket is null").select("cell")
        if too_large.isEmpty():
            return directory
        in_cell = _prefix(F.col("code"), bits) == F.col("cell")
        coded = coded.join(too_large, in_cell, "left_semi")
        start, bits = bits + 1, min(_CODE_BITS, bits + 8)


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with the columns shard and shard_bytes.

    A shard is named by the leading bits of its documents' hash codes and
    holds at most ``max_bytes`` bytes of text.  Adding documents splits the
    shards that outgrow the limit and leaves all others as they are.

    The code comes from doc_id and text.  Repeated rows share it and no bit
    parts them: if they alone outgrow a shard, they are numbered off into
    further ones.  A single text above the limit has a shard to itself.  Null
    text has size 0.  Columns already named shard or shard_bytes are replaced;
    others are carried along.  An empty table gives an empty table.
    """
    coded = _coded(docs)
    directory = split_buckets(written(coded.drop("row"), "shard-codes"), max_bytes)
    placed = coded
    for bits, buckets in directory.items():
        placed = placed.join(
            buckets.select("cell", F.col("bucket").alias(f"bucket_{bits}")),
            _prefix(F.col("code"), bits) == F.col("cell"),
            "left",
        ).drop("cell")
    placed = placed.select("row", "code", "bytes", F.coalesce(*[f"bucket_{bits}" for bits in directory]).alias("bucket"))
    bucket = F.col("bucket")
    name = F.right(F.lpad(F.bin(bucket["prefix"]), _CODE_BITS, "0"), bucket["depth"])
    shards = placed.select("row", "code", "bytes", name.alias("shard"), bucket["shard_bytes"].alias("shard_bytes"))
    if not directory[max(directory)].where(F.col("bucket.shard_bytes") > max_bytes).isEmpty():
        per_shard = F.greatest(F.floor(max_bytes / F.greatest("bytes", F.lit(1))), F.lit(1))
        equal = Window.partitionBy("code").orderBy("bytes")
        crowded = shards.where(F.col("shard_bytes") > max_bytes).withColumn("number", F.row_number().over(equal) - 1)
        page = F.floor(F.col("number") / per_shard)
        left = F.col("shard_bytes") - page * per_shard * F.col("bytes")
        numbered = crowded.select(
            "row", "code", "bytes",
            F.concat_ws("-", "shard", page).alias("shard"),
            F.least(left, per_shard * F.col("bytes")).cast("long").alias("shard_bytes"),
        )
        shards = shards.where(F.col("shard_bytes") <= max_bytes).unionByName(numbered)
    others = [name for name in docs.columns if name not in ("shard", "shard_bytes")]
    return shards.select(*[F.col("row")[name].alias(name) for name in others], "shard", "shard_bytes")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one Parquet file in a folder of its own under ``path``."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def shard_directory(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, and how many bytes that shard holds."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", F.octet_length("text").alias("n_bytes"), "shard", "shard_bytes")
