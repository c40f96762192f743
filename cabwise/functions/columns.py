"""Column expressions shared by the trip operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from cabwise.schema import DROPOFF_TIME, PICKUP_TIME, TRIP_COLUMNS, TRIP_SCHEMA

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_date(time_col: ColumnLike = PICKUP_TIME) -> Column:
    """Calendar date of a wall-clock timestamp.

    Trip times are TIMESTAMP_NTZ, so the date never moves with the session time
    zone.
    """
    return F.to_date(_col(time_col))


def pickup_hour(time_col: ColumnLike = PICKUP_TIME) -> Column:
    """Hour of day, 0 to 23, of a wall-clock timestamp."""
    return F.hour(_col(time_col))


def hour_start(time_col: ColumnLike) -> Column:
    """The clock hour that a wall-clock timestamp falls in, in any session time zone."""
    time = _col(time_col)
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def microseconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Elapsed wall-clock microseconds, in any session time zone."""
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def clock(time: ColumnLike) -> Column:
    """A wall-clock timestamp as an instant, for watermarks: the wall time read as UTC, so that no hour is skipped."""
    return F.timestamp_micros(microseconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), time))


def duration_minutes(
    start: ColumnLike = PICKUP_TIME, end: ColumnLike = DROPOFF_TIME
) -> Column:
    """Elapsed wall-clock minutes between two timestamps, seconds as fractions."""
    return microseconds_between(start, end) / F.lit(60_000_000.0)


def is_suspicious(
    min_fare: float = 50.0,
    max_distance: float = 1.0,
    require_passengers: bool = True,
) -> Column:
    """A large fare for a very short trip, optionally with passengers on board.

    All bounds are strict and a NULL in a tested column fails the test, so the
    predicate is wrapped in ``coalesce(..., false)`` and can be counted safely.
    Every comparison is a plain column-versus-literal test, which Parquet scans
    receive as pushed filters.
    """
    cond = (F.col("fare_amount") > F.lit(min_fare)) & (
        F.col("trip_distance") < F.lit(max_distance)
    )
    if require_passengers:
        cond = cond & (F.col("passenger_count") > F.lit(0))
    return F.coalesce(cond, F.lit(False))


def tip_percent() -> Column:
    """Tip as a percentage of the metered fare; NULL when the tip is NULL.

    Callers keep only positive fares first, so the division is never by zero;
    ``try_divide`` guards the case anyway.
    """
    return F.try_divide(F.col("tip_amount"), F.col("fare_amount")) * F.lit(100.0)


# Money is recorded to the cent.  Summing doubles gives an answer that depends
# on the order rows are added, i.e. on partitioning.  Amounts whose double is
# exactly the nearest double to a whole number of cents are summed as integer
# cents, which is exact and order-free; anything else (fractions of a cent,
# NaN, infinities, magnitudes beyond 1e11) is summed as a double, so no value
# is ever rounded away.
_MAX_EXACT_AMOUNT = 1e11


def _cents(x: Column) -> tuple[Column, Column]:
    cents = F.round(x * F.lit(100.0))
    exact = (F.abs(x) < F.lit(_MAX_EXACT_AMOUNT)) & (cents / F.lit(100.0) == x)
    return cents, F.coalesce(exact, F.lit(False))


def money_split(c: ColumnLike) -> tuple[Column, Column]:
    """One amount as whole cents and as what is no whole number of cents; the other part is 0, as is a null."""
    x = _col(c)
    cents, exact = _cents(x)
    return F.when(exact, cents.cast("bigint")).otherwise(0), F.when(exact | x.isNull(), 0.0).otherwise(x)


def money_parts(c: ColumnLike, name: str) -> list[Column]:
    """Aggregate expressions for the exact sum of an amount, kept in parts.

    The parts (``<name>_cents``, ``<name>_rest``, ``<name>_n``) can be merged by
    :func:`merge_money_parts` at a coarser grouping and finished with
    :func:`money_total`, so multi-level rollups stay exact.
    """
    x = _col(c)
    cents, exact = _cents(x)
    return [
        F.sum(F.when(exact, cents.cast("bigint"))).alias(f"{name}_cents"),
        F.sum(F.when(~exact & x.isNotNull(), x)).alias(f"{name}_rest"),
        F.count(x).alias(f"{name}_n"),
    ]


def merge_money_parts(name: str) -> list[Column]:
    """Aggregate expressions that combine parts made by :func:`money_parts`."""
    return [F.sum(f"{name}_{part}").alias(f"{name}_{part}") for part in ("cents", "rest", "n")]


def money_total(name: str) -> Column:
    """The finished sum from its parts: NULL when no non-null amount was seen."""
    total = F.coalesce(F.col(f"{name}_cents"), F.lit(0)).cast("double") / F.lit(
        100.0
    ) + F.coalesce(F.col(f"{name}_rest"), F.lit(0.0))
    return F.when(F.col(f"{name}_n") > 0, total)


def money_part_columns(name: str) -> list[str]:
    return [f"{name}_{part}" for part in ("cents", "rest", "n")]


def exact_sum(c: ColumnLike) -> Column:
    """Sum of a cent-denominated amount, independent of row order.

    Returns NULL over no non-null values, like ``sum``.
    """
    x = _col(c)
    cents, exact = _cents(x)
    whole = F.sum(F.when(exact, cents.cast("bigint")))
    rest = F.sum(F.when(~exact & x.isNotNull(), x))
    total = F.coalesce(whole, F.lit(0)).cast("double") / F.lit(100.0) + F.coalesce(
        rest, F.lit(0.0)
    )
    return F.when(F.count(x) > 0, total)


def exact_mean(c: ColumnLike) -> Column:
    """Arithmetic mean of a cent-denominated amount over its non-null values."""
    x = _col(c)
    return F.try_divide(exact_sum(x), F.count(x))


def ranked(df, order: Sequence[Column], k: int | None):
    """Sort by ``order`` and keep the first ``k`` rows; ``None`` keeps all rows.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject, a per-partition
    top-k with no full sort.
    """
    out = df.orderBy(*order)
    return out if k is None else out.limit(k)


# Timestamps in a record digest keep every microsecond.
_DIGEST_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def record_digest(
    columns: Sequence[str] = TRIP_COLUMNS, schema: T.StructType = TRIP_SCHEMA
) -> Column:
    """SHA-256 of a record's values, equal exactly when every column is equal.

    NULLs match NULLs (a NULL field is left out of the encoded record, so its
    position still counts); doubles are normalised so -0.0 equals 0.0, as in a
    grouping key; timestamps keep microseconds.  The digest stands in for the
    record wherever only equality matters, so 32 bytes travel or stay in state
    instead of the whole row.
    """
    types = {f.name: f.dataType for f in schema.fields}
    parts = []
    for name in columns:
        value = F.col(name)
        if isinstance(types.get(name), (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)
        parts.append(value.alias(name))
    return F.sha2(F.to_json(F.struct(*parts), _DIGEST_JSON_OPTIONS), 256)


def record_fingerprint(
    columns: Sequence[str] = TRIP_COLUMNS, schema: T.StructType = TRIP_SCHEMA
) -> list[Column]:
    """Two 64-bit hashes of a record's values, 128 bits together, for counting copies.

    Cheaper than :func:`record_digest`: each hash is one pass of xxHash64
    over the values plus one NULL flag per column (so a NULL's position
    counts), with doubles normalised so -0.0 equals 0.0.  A chance collision
    among 10^12 distinct records is about 10^-15.
    """
    types = {f.name: f.dataType for f in schema.fields}
    values = []
    for name in columns:
        value = F.col(name)
        if isinstance(types.get(name), (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)
        values.append(value)
    flags = [F.col(name).isNull() for name in columns]
    return [F.xxhash64(F.lit(salt), *values, *flags) for salt in (1, 2)]


def copies_together(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows dealt over tasks so that those equal in ``columns``, or in all, meet.

    They can then be grouped by these columns without another shuffle.

    Where few records have copies, this needs much less memory than counting
    them in every task before the shuffle: a task then holds one part of the
    shuffled table instead of all different records of its input.  Copies of a
    record are packed together on the way, so even a very frequent one is cheap.
    """
    is_exact = lambda field: not isinstance(field.dataType, (T.DoubleType, T.FloatType))
    exact = [f"`{field.name}`" for field in records.select(*(columns or records.columns)).schema.fields if is_exact(field)]
    return records.repartition(*exact) if exact else records
