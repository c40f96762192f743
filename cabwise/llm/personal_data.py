"""Find personal data, and words that give it away, and take both out of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.llm.text import read_table, written

#: Each kind and its pattern, in the order in which kinds are listed.  Runs are
#: possessive and begin where a run begins, so that long ones take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Characters that show a kind may be there at all.
_HINTS = {"email": "@", "phone": "+"}

#: A word of at least three letters between spaces or punctuation.
_TERM = r"(?<![^\s\"'(\[])\p{L}[\p{L}\p{M}'-]{2,}+(?=[\])\"'.,;:!?]*+(?:\s|$))"


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    worth = lambda digit, i: F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    each = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    return F.aggregate(F.transform(each, worth), F.lit(0), lambda total, n: total + n) % 10 == 0


def _is_valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    small_parts = match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])?(?:\.|$)){4}$")
    card = F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    return (
        F.when(kind == "ip", small_parts)
        .when(kind == "card", card)
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _found(text: Column, kind: str, context_words: int) -> Column:
    """Matches of one kind with the length of the text before each, and the words around.

    The last entry has no match; it is the text after the last one.
    """
    pattern, near = PATTERNS[kind], f"^\\s*+(?:\\S++\\s*+){{0,{context_words}}}"
    match_list = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.transform(
        F.arrays_zip(F.split(text, pattern).alias("gap"), match_list.alias("match")),
        lambda part: F.struct(
            F.lit(kind).alias("kind"),
            F.length(part["gap"]).alias("gap"),
            part["match"].alias("match"),
            F.regexp_extract(part["gap"], near, 0).alias("after_last"),
            F.reverse(F.regexp_extract(F.reverse(part["gap"]), near, 0)).alias("before"),
        ),
    )
    hint = text.contains(_HINTS[kind]) if kind in _HINTS else text.rlike("[0-9][0-9.\\x20-]{6}")
    return F.when(hint & text.rlike(pattern), parts)


def find_entities(docs: DataFrame, context_words: int = 5) -> DataFrame:
    """(doc_id, version, kind, match, start, end, before, after) for each piece of personal data.

    Positions count characters from 0, ``end`` exclusive.  ``before`` and
    ``after`` hold up to ``context_words`` words around the match.  Matches of
    one kind do not overlap.  A match that is no valid address, card or phone
    number is left out.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.filter(F.array(*[_found(text, kind, context_words) for kind in PATTERNS]), lambda parts: parts.isNotNull())
    in_text = Window.partitionBy("doc_id", "version", "kind").orderBy("at")
    length = F.coalesce(F.length("match"), F.lit(0))
    return (
        docs.select("doc_id", F.xxhash64(text).alias("version"), F.explode(found).alias("parts"))
        .dropDuplicates(["doc_id", "version", "parts"])
        .select("doc_id", "version", F.posexplode("parts").alias("at", "part"))
        .select("doc_id", "version", "at", "part.*")
        .withColumn("end", F.sum(F.col("gap") + length).over(in_text))
        .withColumn("after", F.lead("after_last").over(in_text))
        .where(F.col("match").isNotNull() & _is_valid(F.col("kind"), F.col("match")))
        .select("doc_id", "version", "kind", "match", (F.col("end") - length).alias("start"), "end", "before", "after")
    )


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def _same_document(left: str, right: str) -> Column:
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (F.col(f"{left}.version") == F.col(f"{right}.version"))


def _held_entities(entities: DataFrame) -> DataFrame:
    """(doc_id, version, entity, context): each entity of a document once, with the words around it."""
    same_entity = F.when(F.col("kind").isin("card", "phone"), F.regexp_replace("match", "[^0-9]", "")).otherwise(F.lower("match"))
    return entities.groupBy("doc_id", "version", same_entity.alias("entity")).agg(F.min(F.xxhash64("before", "after")).alias("context"))


def revealing_terms(docs: DataFrame, held: DataFrame, min_contexts: int, threshold: float, certainty: float = 0.5) -> DataFrame:
    """(entity, term, disclosure): words that tell which entity stands in the same document.

    An entity e is worth -log p(e) bits, where p(e) is the share of documents
    with it.  A term t discloses log(p(e|t) / p(e)) of these: all, if t never
    occurs without e.  p(e|t) compares the distinct contexts of e in documents
    that hold t with all documents that hold t.  Copies of one context count
    once, and fewer than ``min_contexts`` are no evidence.  p(e|t) must also be
    at least ``certainty``: the rarer e is, the more a vague hint discloses of
    it, and in a very large corpus every entity is rare.
    """
    known = held.groupBy("entity").agg(F.count("*").alias("entity_docs"), F.count_distinct("context").alias("contexts"))
    known = written(known.where(F.col("contexts") >= min_contexts).drop("contexts"), "repeated-entities")
    places = written(held.join(known, "entity", "left_semi"), "entity-places")
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))
    together = (
        own.alias("o")
        .join(places.alias("p"), _same_document("o", "p"))
        .select("entity", "context", F.explode(_distinct_terms(F.col("text"))).alias("term"))
        .distinct()
        .groupBy("entity", "term")
        .agg(F.count("*").alias("contexts"))
    )
    pairs = written(together.where(F.col("contexts") >= min_contexts), "disclosing-pairs")
    spread = docs.select(F.explode(_distinct_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("term_docs"))
    worth = -F.log(F.col("entity_docs") / F.lit(float(docs.count() + 1)))
    given = F.least(F.col("contexts") / F.greatest("term_docs", F.lit(1)), F.lit(1.0))
    return (
        pairs.join(spread, "term")
        .join(known, "entity")
        .where(given >= certainty)
        .select("entity", "term", (1 + F.log(given) / worth).alias("disclosure"))
        .where(F.col("disclosure") >= threshold)
    )


def _places_of(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, version, start, end) wherever a ``term`` stands in any document."""
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))
    holding = own.select("doc_id", "version", F.explode(_distinct_terms(F.col("text"))).alias("term")).join(terms, "term")
    holding = written(holding.groupBy("doc_id", "version").agg(F.collect_set("term").alias("terms")), "disclosing-documents")
    parts = F.arrays_zip(F.split("text", _TERM).alias("gap"), F.regexp_extract_all("text", F.lit(_TERM), F.lit(0)).alias("word"))
    begin = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, end: int>>").alias("found"))

    def next_word(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["word"]), F.lit(0))
        place = F.array(F.struct(start.alias("start"), end.alias("end")))
        is_term = F.coalesce(F.array_contains("terms", F.lower(part["word"])), F.lit(False))
        return F.struct(end.alias("end"), F.when(is_term, F.concat(state["found"], place)).otherwise(state["found"]).alias("found"))

    return (
        own.alias("o")
        .join(holding.alias("h"), _same_document("o", "h"))
        .select("o.doc_id", "o.version", F.aggregate(parts, begin, next_word, lambda state: state["found"]).alias("found"))
        .dropDuplicates(["doc_id", "version"])
        .select("doc_id", "version", F.inline("found"))
    )


def find_personal_data(docs: DataFrame, min_contexts: int = 3, threshold: float = 0.9) -> DataFrame:
    """(doc_id, version, kind, start, end): personal data and the terms that disclose it.

    Kinds are those of :data:`PATTERNS`, and ``term`` for a word whose presence
    in a document tells at least ``threshold`` of what there is to know about
    which entity the document holds; see :func:`revealing_terms`.  Such a word is
    found wherever it stands, also in documents without the entity.

    Null and empty texts hold nothing.  Rows equal in doc_id and text are
    reported once; ``version`` is ``xxhash64`` of the text.  Other columns are
    ignored.  An empty table gives an empty table.
    """
    entities = written(find_entities(docs), "personal-data")
    revealing = revealing_terms(docs, _held_entities(entities), min_contexts, threshold)
    revealing = written(revealing.select("term").distinct(), "disclosing-terms")
    told = _places_of(docs, revealing).select("doc_id", "version", F.lit("term").alias("kind"), "start", "end")
    return entities.select("doc_id", "version", "kind", "start", "end").unionByName(told)


def _per_document(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """(doc_id, text, spans): every document with its spans, by start and then by kind as listed."""
    order = F.array_position(F.array(*[F.lit(kind) for kind in (*PATTERNS, "term")]), F.col("kind"))
    listed = spans.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("spans")
    )
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version")).alias("o")
    same = F.col("o.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("o.version") == F.col("s.version"))
    none = F.array().cast(listed.schema["spans"].dataType)
    return own.join(listed.alias("s"), same, "left").select("o.doc_id", "o.text", F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame, **limits) -> DataFrame:
    """(doc_id, text, spans): documents with personal data replaced by its kind in angle brackets.

    Disclosing terms are removed.  Where spans overlap, the text they cover is
    replaced once, by the kind of the first.  Takes the limits of
    :func:`find_personal_data`, whose rules for odd rows hold here too; every
    row of ``docs`` is returned.
    """
    label = lambda span: F.when(span["kind"] == "term", F.lit("")).otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
    piece = lambda chars, start, end: F.array_join(F.slice(chars, start + 1, F.greatest(end - start, F.lit(0)).cast("int")), "")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    from_chars = lambda chars: F.aggregate(
        "spans",
        begin,
        lambda state, s: F.when(s["end"] <= state["at"], state).otherwise(
            F.struct(
                s["end"].cast("int").alias("at"),
                F.concat(
                    state["out"],
                    F.array(piece(chars, state["at"], s["start"].cast("int")), F.when(s["start"] >= state["at"], label(s)).otherwise("")),
                ).alias("out"),
            )
        ),
        lambda state: F.concat(F.array_join(state["out"], ""), piece(chars, state["at"], F.size(chars))),
    )
    clean = F.transform(F.array(F.split("text", "")), from_chars)[0]
    return _per_document(docs, find_personal_data(docs, **limits)).select(
        "doc_id", F.when(F.size("spans") == 0, F.col("text")).otherwise(clean).alias("text"), "spans"
    )


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = _per_document(docs, find_personal_data(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(kind) for kind in PATTERNS],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
