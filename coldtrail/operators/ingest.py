"""Message parsing, validation, deduplication, lookup enrichment and breach classification."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail import schemas
from coldtrail.functions.text import (evaluate_once, has_wrong_type, is_plain, is_single_object,
                                     parse_payload, trim_json_space, utf8_text)
from coldtrail.functions.timeparse import parse_wire_timestamp, seconds_between, utc_date

# Validation rules in priority order: the first failing rule names the reject reason.
CORRUPT_JSON = "corrupt_json"
UNKNOWN_DEVICE = "unknown_device"
TEMPERATURE_RANGE = (-20.0, 30.0)
BATTERY_RANGE = (0, 100)


def _missing_id(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def validation_reason(df: DataFrame, corrupt: Column) -> Column:
    """The first failing rule of a parsed reading, or null when it passes them all."""
    t = F.col("temperature_c")
    b = F.col("battery_pct")
    rules = [
        (corrupt, CORRUPT_JSON),
        (_missing_id(F.col("event_id")), "missing_event_id"),
        (_missing_id(F.col("device_id")), "missing_device_id"),
        (F.col("event_ts").isNull(), "invalid_event_time"),
        (t.isNull(), "missing_temperature_c"),
        (F.isnan(t) | (t < TEMPERATURE_RANGE[0]) | (t > TEMPERATURE_RANGE[1]),
         "temperature_c_out_of_range"),
        (F.col("door_open").isNull(), "missing_door_open"),
        (b.isNull(), "missing_battery_pct"),
        ((b < BATTERY_RANGE[0]) | (b > BATTERY_RANGE[1]), "battery_pct_out_of_range"),
    ]
    expr = F.when(rules[0][0], F.lit(rules[0][1]))
    for cond, reason in rules[1:]:
        expr = expr.when(cond, F.lit(reason))
    return expr


def classify_payload(df: DataFrame, text_col: str) -> DataFrame:
    """Parse the JSON text in ``text_col`` and add the payload columns, ``event_ts`` and
    ``invalid_reason``.  No row is ever dropped.

    A payload is corrupt when it is not exactly one JSON object or a field has the wrong
    JSON type (a quoted number, a fractional battery level, a quoted boolean).  Empty,
    blank and null payloads parse to empty readings and fail on the missing event id.

    The parse is evaluated in one place: later filters on ``invalid_reason`` stay above
    it instead of being rewritten into the parse expressions, which would run the JSON
    parser once per referenced field.  The same holds for the event time, which several rules look at.
    """
    keep = list(df.columns)
    parsed = df.withColumn("_p", parse_payload(evaluate_once(F.col(text_col))))
    text, unread = trim_json_space(F.col(text_col)), F.col("_p").isNull() | F.col("_p")[schemas.CORRUPT_COLUMN].isNotNull()
    corrupt = F.when(is_plain(F.col(text_col)), unread).otherwise(
        text.isNotNull() & (text != "") & (unread | ~is_single_object(text) | has_wrong_type(text)))
    # A corrupt payload's fields are left empty rather than half-parsed.
    out = parsed.withColumn("_corrupt", evaluate_once(corrupt)).select(
        *keep, *[F.when(~F.col("_corrupt"), F.col("_p")[c]).alias(c) for c in schemas.PAYLOAD_COLUMNS],
        "_corrupt")
    out = out.withColumn("event_ts", evaluate_once(parse_wire_timestamp(F.col("event_time"))))
    out = out.withColumn("invalid_reason", validation_reason(out, F.col("_corrupt"))).drop("_corrupt")
    return out


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per topic record ``(partition, offset)``; records landed twice count once.

    The shuffle on the record's key also spreads the parse that follows evenly, however
    few or large the input files are.
    """
    return messages.dropDuplicates(["partition", "offset"])


def classify_messages(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """One classified row per topic record ``(partition, offset)``; records landed twice
    count once.  ``raw_payload`` is the value as UTF-8 text.

    On an unbounded stream pass ``distinct=False``: a topic reader delivers each offset
    once, and per-offset dedup would keep state for every record ever read.
    """
    if distinct:
        messages = distinct_records(messages)
    envelope = messages.select("partition", "offset", F.col("timestamp").alias("kafka_ingest_ts"),
                               utf8_text(F.col("value")).alias("raw_payload"))
    return classify_payload(envelope, "raw_payload").select(*schemas.CLASSIFIED_COLUMNS)


def split_valid(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)`` by whether a rule failed."""
    return (classified.filter(F.col("invalid_reason").isNull()),
            classified.filter(F.col("invalid_reason").isNotNull()))


ARRIVAL_ORDER = ["kafka_ingest_ts", "partition", "offset"]


def deduplicate_events(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per ``event_id`` (within each ``scope`` group, if given): the earliest
    arrival by ``(kafka_ingest_ts, partition, offset)``.

    Runs as an aggregate, so copies collapse map-side before the shuffle and a heavily
    repeated event never lands whole in one task.
    """
    keys = [*scope, "event_id"]
    rest = [c for c in valid.columns if c not in keys]
    return (valid.groupBy(*keys)
            .agg(F.min_by(F.struct(*rest), F.struct(*ARRIVAL_ORDER)).alias("_row"))
            .select(*keys, "_row.*"))


def first_arrivals(classified: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Every message but the removed copies: the first arrival of each event, and each reject once.

    ``seen`` holds the ``event_id`` of events that arrived before; all messages of these are copies.  They take
    part in the same aggregate, as arrivals without a time, which come first.  So the messages, which are wide,
    are shuffled once and not joined.
    """
    if seen is not None:
        classified = classified.unionByName(seen.select("event_id"), allowMissingColumns=True)
    invalid = F.col("invalid_reason").isNotNull()
    keys = {"_event": F.when(~invalid, F.col("event_id")), "_partition": F.when(invalid, F.col("partition")),
            "_offset": F.when(invalid, F.col("offset"))}
    kept = (classified.groupBy(*[key.alias(name) for name, key in keys.items()])
            .agg(F.min_by(F.struct(*classified.columns), F.struct(*ARRIVAL_ORDER)).alias("_row")).select("_row.*"))
    return kept if seen is None else kept.filter(F.col("offset").isNotNull())


def message_outcomes(classified: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every message but the removed copies of events, in one pass over ``classified``.

    Valid readings are deduplicated and enriched as in :func:`processed_events`; rejects keep their
    ``invalid_reason``, and readings of unknown devices get theirs.  Each message is parsed and
    shuffled once, where separate branches for readings and rejects would do so twice.
    """
    return look_up_devices(first_arrivals(classified), lookup)


def look_up_devices(kept: DataFrame, lookup: DataFrame) -> DataFrame:
    """The outcomes of messages without copies (see :func:`message_outcomes`)."""
    known = lookup.withColumn("_known", F.lit(True))
    joined = derive_event_fields(classify_breach(kept.join(known, "device_id", "left")))
    reason = F.when(F.col("invalid_reason").isNull() & F.col("_known").isNull(), F.lit(UNKNOWN_DEVICE)).otherwise(F.col("invalid_reason"))
    return joined.withColumn("invalid_reason", reason).drop("_known")


def load_device_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with a load ``status``.

    Identical rows collapse.  A device id that still has several rows is ambiguous:
    all its rows get ``rejected_repeated_key`` and stay out of the lookup; every other
    row is ``loaded``.  Ids are compared exactly.
    """
    distinct_rows = registry.select(*schemas.LOOKUP_COLUMNS).distinct()
    per_device = distinct_rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (distinct_rows.join(per_device, "device_id", "left")
            .select(*schemas.LOOKUP_COLUMNS,
                    F.when(F.col("_rows") == 1, F.lit("loaded"))
                    .otherwise(F.lit("rejected_repeated_key")).alias("status")))


def device_lookup(registry: DataFrame) -> DataFrame:
    """The usable lookup: exactly one row per device id.

    One aggregate over the registry, so that Spark can tell the lookup's size from the
    registry's and broadcasts it where that is small enough.
    """
    rest = [c for c in schemas.LOOKUP_COLUMNS if c != "device_id"]
    return (registry.select(*schemas.LOOKUP_COLUMNS).distinct().groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("_rows"), F.first(F.struct(*rest)).alias("_row"))
            .filter((F.col("_rows") == 1) & F.col("device_id").isNotNull())
            .select("device_id", "_row.*").select(*schemas.LOOKUP_COLUMNS))


def classify_breach(enriched: DataFrame) -> DataFrame:
    """``breach`` when the temperature is below the minimum or above the maximum, else
    ``safe``.  A reading on a limit is safe; a missing limit never triggers."""
    t = F.col("temperature_c")
    breach = (t < F.col("min_temp_c")) | (t > F.col("max_temp_c"))
    return enriched.withColumn(
        "breach_status", F.when(breach, F.lit("breach")).otherwise(F.lit("safe")))


def derive_event_fields(df: DataFrame) -> DataFrame:
    """``ingest_delay_seconds`` (ingest minus event time, negative for future-dated
    readings) and ``event_date`` (UTC date of the event)."""
    return (df.withColumn("ingest_delay_seconds", seconds_between(F.col("kafka_ingest_ts"), F.col("event_ts")))
            .withColumn("event_date", utc_date(F.col("event_ts"))))


def processed_events(deduplicated: DataFrame, lookup: DataFrame, *,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicated readings of known devices, enriched and classified.

    ``lookup`` must hold one row per device (see :func:`device_lookup`).  Columns that
    ``deduplicated`` lacks are left out.
    """
    enriched = deduplicated.join(lookup, "device_id", "inner")
    out = derive_event_fields(classify_breach(enriched))
    return out.select(*keep, *[c for c in schemas.PROCESSED_COLUMNS if c in out.columns])


def quarantine_event_date(df: DataFrame) -> Column:
    """Rejects are dated by event time when it parsed and the payload was not corrupt,
    else by ingest time."""
    return F.when(F.col("event_ts").isNotNull() & (F.col("invalid_reason") != CORRUPT_JSON),
                  utc_date(F.col("event_ts"))).otherwise(utc_date(F.col("kafka_ingest_ts")))


def unknown_devices(deduplicated: DataFrame, lookup: DataFrame) -> DataFrame:
    """Deduplicated valid readings whose device is not in the lookup, as rejects."""
    return (deduplicated.join(lookup.select("device_id"), "device_id", "left_anti")
            .withColumn("invalid_reason", F.lit(UNKNOWN_DEVICE)))


def match_misspelt_devices(unknown: DataFrame, lookup: DataFrame) -> DataFrame:
    """Readings of unknown devices, compared with the lookup again without the case of A to Z and spaces at either end.

    ``outcome`` is ``recovered`` if exactly one device matches, ``ambiguous`` if several do, else ``unknown``.
    Only recovered readings get ``matched_device_id``, ``facility_id`` and ``breach_status``.
    """
    plain = F.translate(F.trim("device_id"), string.ascii_uppercase, string.ascii_lowercase).alias("_plain_id")
    device = F.struct(F.col("device_id").alias("matched_device_id"), "facility_id", "min_temp_c", "max_temp_c")
    devices = lookup.groupBy(plain).agg(F.count("*").alias("_devices"), F.first(device).alias("_device"))
    one = F.col("_devices") == 1
    matched = unknown.withColumn("_plain_id", plain).join(devices, "_plain_id", "left").select(
        *unknown.columns, F.when(one, "recovered").when(F.col("_devices") > 1, "ambiguous").otherwise("unknown").alias("outcome"),
        F.when(one, F.col("_device")).alias("_device")).select("*", "_device.*").drop("_device")
    known = F.col("matched_device_id").isNotNull()
    return (classify_breach(matched).withColumn("breach_status", F.when(known, F.col("breach_status")))
            .drop("min_temp_c", "max_temp_c"))


def processed_rows(outcomes: DataFrame) -> DataFrame:
    """The readings of known devices among :func:`message_outcomes`, as :func:`processed_events` gives them."""
    return outcomes.filter(F.col("invalid_reason").isNull()).select(*[c for c in schemas.PROCESSED_COLUMNS if c in outcomes.columns])


def quarantine_rows(outcomes: DataFrame) -> DataFrame:
    """The rejects among :func:`message_outcomes`, as :func:`quarantine_records` gives them."""
    rejects = outcomes.filter(F.col("invalid_reason").isNotNull())
    columns = [c for c in schemas.QUARANTINE_COLUMNS[:-1] if c in rejects.columns]
    return rejects.select(*columns, quarantine_event_date(rejects).alias("event_date"))


def quarantine_records(classified: DataFrame, deduplicated: DataFrame, lookup: DataFrame,
                       *, keep: Sequence[str] = ()) -> DataFrame:
    """Every rejected message with one reason: rule failures (never deduplicated) plus
    deduplicated valid readings from devices missing from the lookup."""
    _, invalid = split_valid(classified)
    rejects = invalid.unionByName(unknown_devices(deduplicated, lookup).select(*classified.columns))
    return rejects.select(*keep, *schemas.QUARANTINE_COLUMNS[:-1],
                          quarantine_event_date(rejects).alias("event_date"))


def lookup_coverage(classified: DataFrame, lookup: DataFrame) -> DataFrame:
    """Device ids with valid readings (before deduplication) but no usable lookup row."""
    valid, _ = split_valid(classified)
    return (valid.join(lookup.select("device_id"), "device_id", "left_anti")
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("event_id").alias("distinct_event_ids"),
                 F.min("kafka_ingest_ts").alias("first_seen"),
                 F.max("kafka_ingest_ts").alias("last_seen")))


def clock_skew(classified: DataFrame, max_skew_seconds: float = 300.0) -> DataFrame:
    """Valid readings dated more than ``max_skew_seconds`` after their ingest time.

    Such readings would push an event-time watermark forward and make good readings
    look late; flag them before they reach a watermarked stream.
    """
    valid, _ = split_valid(classified)
    skew = seconds_between(F.col("event_ts"), F.col("kafka_ingest_ts"))
    return (valid.filter(F.unix_micros("event_ts") - F.unix_micros("kafka_ingest_ts")
                         > F.lit(int(round(max_skew_seconds * 1_000_000))))
            .select("partition", "offset", "event_id", "device_id", "event_ts",
                    "kafka_ingest_ts", skew.alias("skew_seconds")))
