"""Mix sources so that each contributes its target share of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.llm.text import read_table, written

#: A document's place in the order is a 36-bit number, read 12 bits at a time.
_DIGIT_BITS = 12
_DIGITS = 3


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources, ordered by code point with null last, take the ``weights`` in
    turn.  They share ``total_share`` of all words by weight.  A target never
    exceeds ``max_copies`` times what its source holds; the excess goes to the
    other sources by weight until no target is above its limit.

    Sorting by limit over weight puts the sources that reach their limit
    first, so running sums give every target without repeated resharing.
    """
    order = [F.col("source").isNull(), F.col("source")]
    turn = (F.row_number().over(Window.orderBy(*order)) - 1) % len(weights)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), *order)
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    shared = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    limited = F.col("per_weight") * F.col("weight") >= F.col("limit")
    return (
        sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * float(max_copies))
        .withColumn("per_weight", shared / F.sum("weight").over(onwards))
        .withColumn("rate", F.max(F.when(~limited, F.col("per_weight"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(limited, F.col("limit")).otherwise(F.col("rate") * F.col("weight")).alias("target"),
        )
    )


def _drawn(docs: DataFrame, importance: str | None, seed: int) -> DataFrame:
    """(row, source, size, importance, draw): one uniform number for each document."""
    text = F.coalesce("text", F.lit(""))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 12) + 0.5) / float(1 << 52)
    weight = F.greatest(F.coalesce(F.col(importance).cast("double"), F.lit(0.0)), F.lit(0.0)) if importance else F.lit(1.0)
    return docs.select(
        F.struct("*").alias("row"), "source", _size(F.col("text")).alias("size"), weight.alias("importance"), draw.alias("draw")
    )


def _ranked(drawn: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """``drawn`` beside its source's columns, with certain copies and place in the order.

    A document is due ``rate * importance`` copies.  The whole part is certain.
    The rest is its chance of one more, and Pareto sampling orders documents by
    the odds of their random number over the odds of that chance.  ``place``
    is that quotient on a scale from 0 to 2**36, null where nothing is left to
    chance.
    """
    due = F.least(F.col("rate") * F.col("importance"), F.lit(float(max_copies)))
    chance, draw = F.col("due") - F.col("certain"), F.col("draw")
    odds = (draw / (1 - draw)) * ((1 - chance) / chance)
    place = F.when(chance > 0, F.floor(odds / (1 + odds) * float(1 << _DIGIT_BITS * _DIGITS)))
    same = F.col("own.source").eqNullSafe(F.col("of.source"))
    return (
        drawn.alias("own")
        .join(targets.alias("of"), same, "left")
        .drop(F.col("of.source"))
        .withColumn("due", due)
        .withColumn("certain", F.floor("due"))
        .withColumn("place", place)
    )


def plan_mix(drawn: DataFrame, max_copies: int = 2, **sharing) -> DataFrame:
    """(source, source_size, target, rate, cutoff, extra): how to pick from each source.

    Documents placed before ``cutoff`` get one copy beyond their certain ones.
    The cutoff is found digit by digit from sums of words per digit, so no
    source is ever sorted as a whole.  ``extra`` is the one document beyond
    the cutoff whose size best fills what is still missing.
    """
    sources = drawn.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("importance")).alias("important")
    )
    targets = source_targets(sources.select("source", "source_size"), max_copies=max_copies, **sharing)
    same = lambda left, right: F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))
    rates = targets.alias("t").join(sources.alias("s"), same("t", "s")).select(
        "t.*", F.coalesce(F.try_divide("t.target", "s.important"), F.lit(0.0)).alias("rate")
    )
    ranked = _ranked(drawn, written(rates, "mix-rates"), max_copies)
    found = ranked.groupBy("source", "source_size", "target", "rate").agg(
        F.lit(0).cast("long").alias("cutoff"),
        (F.first("target") - F.sum(F.col("certain") * F.col("size"))).alias("missing"),
    )
    for digit in range(_DIGITS):
        found = written(found, "mix-cutoffs")
        after = _DIGIT_BITS * (_DIGITS - 1 - digit)
        bins = (
            ranked.select("source", "size", F.shiftright("place", after).alias("bin"))
            .alias("r")
            .join(found.select("source", "cutoff", "missing").alias("f"), same("r", "f"))
            .where(F.shiftright("bin", _DIGIT_BITS) == F.col("cutoff"))
            .groupBy("r.source", "cutoff", "missing", "bin")
            .agg(F.sum("size").alias("size"))
            .withColumn("running", F.sum("size").over(Window.partitionBy("source").orderBy("bin")))
        )
        fits = F.col("running") <= F.col("missing")
        step = bins.groupBy("source").agg(
            F.min(F.when(~fits, F.col("bin"))).alias("bin"), F.max(F.when(fits, F.col("running"))).alias("used")
        )
        past_all = F.shiftleft(F.col("f.cutoff") + 1, _DIGIT_BITS)
        found = (
            found.alias("f")
            .join(step.alias("s"), same("f", "s"), "left")
            .select(
                "f.source", "source_size", "target", "rate",
                F.coalesce("s.bin", past_all).alias("cutoff"),
                (F.col("missing") - F.coalesce("used", F.lit(0))).alias("missing"),
            )
        )
    found = written(found, "mix-cutoffs")
    distance = F.abs(F.col("size") - F.col("missing"))
    extra = (
        ranked.select("source", "size", "place")
        .alias("r")
        .join(found.select("source", "cutoff", "missing").alias("f"), same("r", "f"))
        .where((F.col("place") >= F.col("cutoff")) & (distance < F.col("missing")))
        .groupBy("r.source")
        .agg(F.min(F.struct(distance.alias("distance"), "place", "size")).alias("extra"))
    )
    return found.alias("f").join(extra.alias("e"), same("f", "e"), "left").select("f.*", "e.extra").drop("missing")


def _copies(drawn: DataFrame, plan: DataFrame, max_copies: int) -> DataFrame:
    """``drawn`` beside its source's plan, with the number of copies the mix takes."""
    is_extra = (F.col("place") == F.col("extra.place")) & (F.col("size") == F.col("extra.size"))
    one_more = F.coalesce((F.col("place") < F.col("cutoff")) | is_extra, F.lit(False))
    return _ranked(drawn, plan, max_copies).withColumn("copies", F.col("certain") + one_more.cast("long"))


def mix_sources(
    docs: DataFrame, importance: str | None = None, max_copies: int = 2, seed: int = 7, **sharing
) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken.

    A source's share is a number of words; see :func:`source_targets` for
    ``weights`` and ``total_share``.  Within a source, documents are taken in
    proportion to the column ``importance`` (alike if not given; null or
    negative counts as 0), at most ``max_copies`` times each.

    The random order depends on ``seed``, doc_id and text alone, so a rerun
    takes the same rows, and repeated rows are taken or left together.  Null
    sources are a source of their own; null, empty and wordless texts have size
    0 and go with the rest.  Other columns of ``docs`` are carried along,
    whatever their names.  An empty table gives an empty table.
    """
    drawn = _drawn(docs, importance, seed)
    narrow = written(drawn.drop("row"), "mix-draws")
    plan = written(plan_mix(narrow, max_copies, **sharing), "mix-plan")
    taken = _copies(drawn, plan, max_copies).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the default mix takes."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    drawn = _drawn(docs, None, seed=7).withColumn("doc_id", F.col("row.doc_id")).drop("row")
    drawn = written(drawn, "mix-draws")
    plan = written(plan_mix(drawn), "mix-plan")
    return _copies(drawn, plan, max_copies=2).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
