"""The meters' messages as tables: the latest state of every trip, and the charges in their JSON details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRIP_EVENTS_FROM_JSON_SQL = r"""
WITH m AS (
  SELECT record_id, CASE WHEN json_valid(details) THEN details::JSON END AS d FROM trip_messages WHERE details IS NOT NULL),
c AS (SELECT record_id, d, d->'$.charges' AS charges, json_type(d->'$.charges') AS form FROM m WHERE json_type(d) = 'OBJECT'),
e AS (
  SELECT record_id, d, UNNEST(json_keys(charges)) AS name, NULL AS item, charges FROM c WHERE form = 'OBJECT'
  UNION ALL
  SELECT record_id, d, NULL, UNNEST(CAST(charges AS JSON[])), NULL FROM c WHERE form = 'ARRAY'),
a AS (
  SELECT record_id, d, COALESCE(name, CASE WHEN json_type(item->'$.name') = 'VARCHAR' THEN item->>'$.name' END) AS charge_name,
         CASE WHEN name IS NULL THEN item->'$.amount' ELSE json_extract(charges, '$."' || name || '"') END AS amount FROM e),
v AS (
  SELECT *, CASE WHEN json_type(amount) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(amount AS DOUBLE)
                 WHEN json_type(amount) = 'VARCHAR' AND regexp_full_match(amount->>'$', '-?[0-9]+(\.[0-9]+)?')
                 THEN CAST(amount->>'$' AS DOUBLE) END AS value FROM a)
SELECT record_id,
       CASE json_type(ANY_VALUE(d)->'$.device') WHEN 'VARCHAR' THEN ANY_VALUE(d)->>'$.device'
            WHEN 'OBJECT' THEN ANY_VALUE(d)->>'$.device.model' END AS device,
       charge_name, SUM(value) AS amount
FROM v WHERE record_id NOT IN (SELECT record_id FROM v WHERE charge_name IS NULL OR value IS NULL)
GROUP BY record_id, charge_name
"""

LOAD_TRIP_MESSAGES_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY trip_id, version ORDER BY received_at, record_id) AS nth FROM trip_messages),
c AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY trip_id ORDER BY version DESC) AS back, COUNT(*) OVER (PARTITION BY trip_id) AS n FROM r WHERE nth = 1),
d AS (SELECT trip_id, LIST(record_id ORDER BY record_id) AS dropped FROM r WHERE nth > 1 GROUP BY trip_id)
SELECT c.trip_id, version, kind, pickup_at, pickup_zone, total_amount, n AS message_count, COALESCE(dropped, []) AS dropped_record_ids
FROM c LEFT JOIN d ON c.trip_id = d.trip_id WHERE back = 1
"""

_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def _is(value: Column, kind: str) -> Column:
    return F.coalesce(F.schema_of_variant(value).rlike(f"^({kind})"), F.lit(False))


def _text(value: Column) -> Column:
    """A JSON string; null for any other JSON value."""
    return F.when(_is(value, "STRING"), F.try_variant_get(value, "$", "string"))


def _amount(value: Column) -> Column:
    """A JSON number, or a string that holds a plain decimal number; null for anything else."""
    written = _text(value)
    number = F.when(_is(value, "BIGINT|DECIMAL|DOUBLE|FLOAT"), F.try_variant_get(value, "$", "double"))
    return F.coalesce(number, F.when(written.rlike(_PLAIN_NUMBER), written.cast("double")))


def parse_whole(text: Column) -> Column:
    """JSON text as a variant; null if it is not JSON or if anything follows its value.

    The parser stops after the first value.  As the first of two elements of a
    list, the value must end where the text does.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",null]")))
    return F.when(F.size(F.try_variant_get(both, "$", "array<variant>")) == 2, F.try_variant_get(both, "$[0]", "variant"))


def charges_in(details: Column) -> Column:
    """The charges of a message as an array of (name, amount); null if any part of them cannot be read.

    ``charges`` is an object from names to amounts, or a list of objects with
    ``name`` and ``amount``.
    """
    part = lambda value, path: F.try_variant_get(value, path, "variant")
    charge = lambda name, value: F.struct(name.alias("name"), _amount(value).alias("amount"))
    charges = part(details, "$.charges")
    named = F.transform(F.map_entries(F.try_variant_get(charges, "$", "map<string, variant>")), lambda e: charge(e["key"], e["value"]))
    listed = F.transform(F.try_variant_get(charges, "$", "array<variant>"), lambda c: charge(_text(part(c, "$.name")), part(c, "$.amount")))
    found = F.when(_is(charges, "OBJECT"), named).when(_is(charges, "ARRAY"), listed)
    return F.when(F.forall(found, lambda c: c["name"].isNotNull() & c["amount"].isNotNull()), found)


def store_details(messages: DataFrame, path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Store the messages that have details, and return the readable and the quarantined ones.

    ``details`` is stored at ``path`` as a variant: every field of every form
    that the meters have sent or will send is kept with its own type, and
    fields can be read without parsing the text again.  Messages whose charges
    cannot be read go to ``quarantine_path`` as they came.
    """
    spark = messages.sparkSession
    parsed = messages.where("details is not null").withColumn("parsed", parse_whole(F.col("details")))
    readable = charges_in(F.col("parsed")).isNotNull()
    kept = parsed.where(readable).withColumn("details", F.col("parsed")).drop("parsed")
    kept.write.mode("overwrite").parquet(path)
    rejected = parsed.where(~readable).drop("parsed")
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(kept.schema).parquet(path), spark.read.schema(rejected.schema).parquet(quarantine_path)


def trip_charges(stored: DataFrame) -> DataFrame:
    """(record_id, device, charge_name, amount): one row per message and name of a charge.

    ``stored`` comes from :func:`store_details`.  Names are as sent, known or
    not.  A message that lists a name several times has one row with their sum.
    """
    device = F.try_variant_get("details", "$.device", "variant")
    model = F.try_variant_get("details", "$.device.model", "variant")
    charges = stored.select("record_id", F.coalesce(_text(device), _text(model)).alias("device"), charges_in(F.col("details")).alias("charges"))
    named = charges.withColumn("charge_name", F.explode(F.array_distinct(F.col("charges.name"))))
    same = F.filter("charges", lambda c: c["name"] == F.col("charge_name"))
    return named.select("record_id", "device", "charge_name", F.aggregate(same, F.lit(0.0), lambda total, c: total + c["amount"]).alias("amount"))


_STATE = ("kind", "pickup_at", "pickup_zone", "total_amount")


def load_messages(messages: DataFrame, path: str) -> None:
    """Merge a day's messages, or those of several days, into the table at ``path``.

    The table has a folder per day of receipt.  In it, the copies of one
    message, equal in trip and version, are one row: ``counted`` is the one
    received first, ``record_ids`` names all.  Loading a day again replaces its
    folder with the same rows.
    """
    counted = F.min(F.struct("received_at", "record_id", *_STATE)).alias("counted")
    day = F.to_date("received_at").alias("received_on")
    merged = messages.groupBy(day, "trip_id", "version").agg(counted, F.collect_list("record_id").alias("record_ids"))
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("received_on").parquet(path)


def trip_states(spark: SparkSession, path: str) -> DataFrame:
    """One row per trip of the table at ``path``: its latest version, whenever that was received.

    ``message_count`` counts the trip's different messages, and
    ``dropped_record_ids`` names the copies that did not count, in order.
    """
    messages = spark.read.parquet(path).groupBy("trip_id", "version").agg(
        F.min("counted").alias("counted"), F.flatten(F.collect_list("record_ids")).alias("record_ids")
    )
    others = F.array_remove("record_ids", F.col("counted.record_id"))
    latest = messages.withColumn("others", others).groupBy("trip_id").agg(
        F.max(F.struct("version", "counted")).alias("last"),
        F.count(F.lit(1)).alias("message_count"),
        F.sort_array(F.flatten(F.collect_list("others"))).alias("dropped_record_ids"),
    )
    return latest.select("trip_id", "last.version", *[f"last.counted.{name}" for name in _STATE], "message_count", "dropped_record_ids")


def load_trip_messages(messages: DataFrame, path: str) -> DataFrame:
    """Load the messages day by day, in the order of receipt, and return the state of every trip."""
    days = [row.day for row in messages.select(F.to_date("received_at").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        load_messages(messages.where(F.to_date("received_at") == F.lit(day)), path)
    return trip_states(messages.sparkSession, path)
