"""Quality rules whose limits follow each language and source.

Two fixed rules reject text that is too short or repeats itself.  Every other
limit is learned: quantile sketches describe how a measure is spread within
one language and source, and a document is rejected where it lies far outside
of that spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.text import bind, hashed_windows, read_table, words, written

_SYMBOLS = "#*$%&|<>"
_WINDOW = 8

#: Measures with a learned upper limit, and how far above the upper quartile a
#: value must lie at least, so that a source of very even text stays whole.
MEASURES = {"symbol_share": 0.05, "dup_line_share": 0.4, "word_length": 4.0}


def _repeated_words(text_words: Column) -> Column:
    """How many words lie in a window of eight words that the text has twice or more."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        repeats = lambda s: F.filter(
            s, lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"])
        )
        return bind(
            ordered,
            lambda s: bind(
                F.sort_array(F.transform(repeats(s), lambda x: x["at"])),
                lambda starts: F.aggregate(
                    F.transform(
                        starts,
                        lambda at, i: F.least(F.lit(_WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(_WINDOW))),
                    ),
                    F.lit(0),
                    lambda total, n: total + n,
                ),
            ),
        )

    return bind(
        hashed_windows(text_words, _WINDOW),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes)),
    )


def measure(text: Column) -> Column:
    """The counts that the rules are about, as one struct; null text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{_SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def _shares(m: Column) -> dict[str, Column]:
    """The measures with learned limits; null where a text has nothing to measure."""
    return {
        "symbol_share": F.try_divide(m["n_symbols"], m["word_chars"]),
        "dup_line_share": F.try_divide(m["n_dup_lines"], m["n_lines"]),
        "word_length": F.try_divide(m["word_chars"], m["n_words"]),
    }


def learn_limits(measured: DataFrame, spread: float = 4.0) -> DataFrame:
    """(lang, source, limits): the largest value of each measure that is not rejected.

    A limit is the upper quartile plus ``spread`` times the distance between
    the quartiles, or plus the measure's least margin if that is more.  The
    quartiles come from KLL sketches, which each task fills from its own rows
    and Spark then merges: a source of any size sends one sketch per task.
    """
    shares = _shares(F.col("measures"))
    sketched = measured.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(F.coalesce(share, F.lit(0.0))).alias(name) for name, share in shares.items()]
    )
    quartile = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
    limits = [
        (
            quartile(name, 0.75)
            + F.greatest(spread * (quartile(name, 0.75) - quartile(name, 0.25)), F.lit(margin))
        ).alias(name)
        for name, margin in MEASURES.items()
    ]
    return sketched.select("lang", "source", F.struct(*limits).alias("limits"))


def judge(
    measured: DataFrame, limits: DataFrame, min_words: int = 20, max_repeat_percent: int = 30
) -> DataFrame:
    """``measured`` with base_failed and kept.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows.  ``kept``: not
    ``base_failed``, and no measure above the limit of its language and source.
    """
    m, own, learned = F.col("measures"), measured.alias("own"), limits.alias("learned")
    same = F.col("own.lang").eqNullSafe(F.col("learned.lang")) & F.col("own.source").eqNullSafe(F.col("learned.source"))
    base_failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
    within = F.lit(True)
    for name, share in _shares(m).items():
        within &= F.coalesce(share <= F.col("limits")[name], F.lit(True))
    return own.join(learned, same, "left").select(
        "own.*", base_failed.alias("base_failed"), (~base_failed & within).alias("kept")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with the columns of ``docs``.

    Needs ``text``, ``lang`` and ``source``; any other column is carried
    along, whatever its name.  A null language or source is a group of its
    own.  Null, empty and wordless texts are rejected.  Repeated rows are each
    judged alike.  An empty table gives an empty table.

    Texts are measured twice, once for the limits and once to apply them,
    which moves no text between machines.
    """
    measured = docs.select(F.struct("*").alias("row"), "lang", "source", measure(F.col("text")).alias("measures"))
    limits = written(learn_limits(measured), "quality-limits")
    return judge(measured, limits).where("kept").select("row.*")


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """What the rules count in each document, and whether they keep it."""
    docs = read_table(spark, tables, "documents")
    measured = docs.select("doc_id", "lang", "source", measure(F.col("text")).alias("measures"))
    measured = written(measured, "quality-measures")
    return judge(measured, learn_limits(measured)).select(
        "doc_id", "lang", "source", "measures.*", "base_failed", "kept"
    )
