"""Text expressions shared by the corpus operators, and where their tables live."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.session import scratch_path

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"
_WHITESPACE_RUN = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later jobs then start from files that any executor can read, and Spark
    knows the true size of the table when it plans joins against it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once however often it is used.

    Inside a higher-order function an outer expression may be evaluated again
    for every element; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    other_capitals = r"[[\p{javaUpperCase}\p{javaTitleCase}]&&[^A-Z]]"
    return F.when(text.rlike(other_capitals), F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))


def words(text: Column) -> Column:
    """The runs of characters other than whitespace, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _WHITESPACE_RUN), "")


def terms(text: Column) -> Column:
    """The runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def hashed_windows(items: Column, width: int) -> Column:
    """A 64-bit hash of every ``width`` consecutive items of an array, in order.

    Empty where the array is shorter than ``width``.  Windows are joined from
    two shorter ones each, so the work per item grows with the logarithm of
    the width.
    """

    def joined(singles: Column, n: int) -> Column:
        if n == 1:
            return singles
        half = 1 << ((n - 1).bit_length() - 1)
        later = lambda windows, by: F.slice(windows, by + 1, F.size(windows))
        pair = lambda first, second: F.zip_with(first, second, lambda x, y: F.xxhash64(x, y))
        if n == 2 * half:
            return bind(joined(singles, half), lambda w: pair(w, later(w, half)))
        return pair(joined(singles, half), later(joined(singles, n - half), half))

    return bind(
        F.transform(items, lambda item: F.xxhash64(item)),
        lambda singles: F.slice(joined(singles, width), 1, F.greatest(F.size(singles) - (width - 1), F.lit(0))),
    )


def fingerprint(*columns: Column) -> Column:
    """A 128-bit hash of the columns, as a struct of two independent 64-bit hashes."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("second"), *columns).alias("b"))
