"""Find license notices, word for word or slightly changed."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.text import bind, read_table, terms, written

#: Phrases that name a license, and the label each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Openings of common license notices, and the label each stands for.  The part
#: of a label before a hyphen is its family.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "gpl-lesser",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "gpl-affero",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
}


def _phrase_places(words: Column) -> Column:
    """(at, label) wherever the words of a phrase stand one after another."""

    def starts(phrase: str) -> Column:
        parts = phrase.split()
        stands = lambda i: F.forall(
            F.array(*[F.get(words, i + k).eqNullSafe(F.lit(part)) for k, part in enumerate(parts)]), lambda ok: ok
        )
        return F.transform(
            F.filter(F.sequence(F.lit(0), F.size(words) - 1), stands),
            lambda i: F.struct(i.cast("long").alias("at"), F.lit(PHRASES[phrase]).alias("label")),
        )

    none = F.array().cast("array<struct<at:bigint,label:string>>")
    last_words = F.array(*[F.lit(word) for word in sorted({phrase.split()[-1] for phrase in PHRASES})])
    return F.when(F.arrays_overlap(words, last_words), F.concat(*[starts(p) for p in PHRASES])).otherwise(none)


def _notice_table(spark: SparkSession, notices: dict[str, str], threshold: float) -> DataFrame:
    """(notice, label, tokens, need): ``need`` tokens must be shared to reach the threshold."""
    rows = F.array(*[F.struct(F.lit(text).alias("notice"), F.lit(label).alias("label")) for text, label in notices.items()])
    tokens = F.array_distinct(terms(F.col("notice")))
    return (
        spark.range(1)
        .select(F.inline(rows))
        .withColumn("tokens", tokens)
        .withColumn("need", F.ceil(F.round(F.size("tokens") * threshold, 6)))
    )


def _matching_blocks(blocks: DataFrame, ranks: DataFrame, notices: DataFrame) -> DataFrame:
    """(doc_id, version, block, label, score) for every block that holds enough of a notice.

    Tokens stand in order of how few documents hold them.  A block that shares
    ``need`` tokens with a notice shares one of the notice's first
    ``size - need + 1``, so only those are looked up.  A pair goes on if the
    tokens that are left on both sides can still reach ``need``, and is then
    counted in full.
    """
    by_rank = lambda df, *keys: (
        df.join(F.broadcast(ranks), "token")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    )
    exploded = notices.select("notice", "label", "need", F.explode("tokens").alias("token"))
    ordered = by_rank(exploded, "notice", "label", "need").withColumnRenamed("ranks", "wanted")
    first = ordered.select("*", F.posexplode(F.expr("slice(wanted, 1, cast(size(wanted) - need + 1 as int))")).alias("at", "rank"))
    held = by_rank(blocks.select("doc_id", "version", "block", F.explode("tokens").alias("token")), "doc_id", "version", "block")
    pairs = held.select("*", F.posexplode("ranks").alias("block_at", "rank")).join(F.broadcast(first), "rank")
    left_after = F.least(F.size("ranks") - F.col("block_at"), F.size("wanted") - F.col("at"))
    reachable = F.least("block_at", "at") + left_after
    shared = F.size(F.array_intersect("ranks", "wanted"))
    return (
        pairs.where((F.size("ranks") >= F.col("need")) & (reachable >= F.col("need")))
        .where(shared >= F.col("need"))
        .select("doc_id", "version", "block", "label", (shared / F.size("wanted")).alias("score"), shared.alias("shared"))
    )


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, threshold: float = 0.9) -> DataFrame:
    """(doc_id, n_words, places, labels, score): license phrases and notices per document.

    ``places`` are (at, label) for each phrase of :data:`PHRASES`, where ``at``
    counts words from 0.  ``labels`` adds those of all notices of which some
    block holds a share of at least ``threshold`` of the distinct words; of one
    family, a block counts for the notice it shares most words with.  ``score``
    is 1 where a phrase stands, else the largest share found, else 0.

    Blocks are the lines and, as notices are often wrapped, runs of words across
    lines.  These overlap so that any run twice as long as the longest notice
    lies within one.  A line longer than a run is cut into runs only, so that
    words count together only where they stand near each other.

    Null text has no words.  Every row is reported, repeated ones too.
    Other columns are ignored.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    table = _notice_table(spark, notices, threshold)
    # The notices are a parameter, so their vocabulary is small.
    wanted = table.select("tokens", "need", F.size(terms(F.col("notice"))).alias("length")).collect()
    fewest, longest = min(row.need for row in wanted), max(row.length for row in wanted)
    array_of = lambda tokens: F.array(*[F.lit(token) for token in tokens])
    known = array_of(sorted({token for row in wanted for token in row.tokens}))
    holds_notice = lambda words: functools.reduce(
        Column.__or__, [F.size(F.array_intersect(words, array_of(row.tokens))) >= row.need for row in wanted]
    )
    run = 3 * longest
    # Most texts lack the words of every notice, so they need no runs; nor does a single short line.
    runs = lambda lines, words: F.when(
        ((F.size(lines) > 1) | (F.size(words) > run)) & bind(F.array_intersect(words, known), holds_notice),
        F.transform(F.sequence(F.lit(1), F.size(words), F.lit(longest)), lambda at: F.slice(words, at, run)),
    ).otherwise(F.array().cast("array<array<string>>"))
    text = F.coalesce("text", F.lit(""))
    by_line = F.transform(F.split(text, "\n"), terms)
    read = bind(
        by_line,
        lambda lines: bind(
            F.flatten(lines),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                _phrase_places(words).alias("places"),
                F.array_intersect(words, known).alias("known"),
                F.filter(
                    F.transform(F.concat(F.filter(lines, lambda line: F.size(line) <= run), runs(lines, words)), lambda block: F.array_intersect(block, known)),
                    lambda block: F.size(block) >= fewest,
                ).alias("blocks"),
            ),
        ),
    )
    scanned = written(docs.select("doc_id", F.xxhash64(text).alias("version"), read.alias("read")).select("doc_id", "version", "read.*"), "license-words")
    counted = scanned.select(F.explode("known").alias("token")).groupBy("token").count()
    tokens = table.select(F.explode("tokens").alias("token")).distinct().join(counted, "token", "left")
    in_order = tokens.agg(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token"))).alias("all"))
    ranks = written(in_order.select(F.posexplode("all").alias("rank", "entry")).select("rank", "entry.token"), "license-ranks")
    blocks = scanned.select("doc_id", "version", F.posexplode("blocks").alias("block", "tokens"))
    family = F.substring_index("label", "-", 1)
    found = (
        _matching_blocks(blocks, ranks, table)
        .groupBy("doc_id", "version", "block", family.alias("family"))
        .agg(F.max_by(F.struct("label", "score"), F.struct("shared", "score", "label")).alias("best"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("best.label").alias("noticed"), F.max("best.score").alias("share"))
    )
    every = scanned.drop("known", "blocks").alias("own")
    same = F.col("own.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("own.version") == F.col("f.version"))
    phrased = F.transform("places", lambda place: place["label"])
    return every.join(found.alias("f"), same, "left").select(
        "own.doc_id",
        "n_words",
        "places",
        F.array_sort(F.array_union(phrased, F.coalesce("noticed", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses of each document, and where its license phrases stand."""
    at = F.transform("places", lambda place: place["at"])
    base = F.array_sort(F.array_distinct(F.transform("places", lambda place: place["label"])))
    return scan_licenses(read_table(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
