"""Validation of arriving files, from notifications or from a folder listing.

A notification body is JSON with a ``Records`` list; each record names a
bucket, an object key (URL-encoded as announced) and a size. Every record of
every notification is checked, not only the first, so a manifest of any size
is validated in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.functions import decode_object_key, ends_with_exact
from claimscope.sources.csv_ranges import CELLS

CSV_SUFFIX = ".csv"

# Reasons of a verdict, in the order the rules are checked.
MALFORMED = "malformed"
INVALID_FILE_TYPE = "invalid_file_type"
EMPTY_FILE = "empty_file"
PASSED = "passed"

# Outcomes of loading a file, beside the reasons against it above.
MISSING_COLUMNS = "missing_columns"
LOADED = "loaded"

# Header names the curation needs, as the published provider file spells them.
REQUIRED_HEADER = S.CSV_HEADER_NAMES


def parse_arrival_events(events: DataFrame) -> DataFrame:
    """Flatten notifications into a manifest, one row per announced record.

    A null body, text that is not JSON, a body without ``Records`` or with an
    empty list gives one row whose record fields are null. ``size_bytes`` is
    the announced size when it is a JSON integer or a string of digits.
    """
    # The JSON parser stops after the first value; as the only element of a list, a body must be one value.
    is_json = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    parsed = events.select(
        "event_id",
        "received_at",
        F.when(is_json, F.from_json("body", S.EVENT_BODY_SCHEMA, {"allowSingleQuotes": "false"})).alias("_body"),
    )
    exploded = parsed.select(
        "event_id",
        "received_at",
        F.posexplode_outer("_body.Records").alias("record_index", "_rec"),
    )
    size_text = F.col("_rec.s3.object.size")
    return exploded.select(
        "event_id",
        "received_at",
        F.col("record_index").cast("int").alias("record_index"),
        F.col("_rec.s3.bucket.name").alias("bucket"),
        F.col("_rec.s3.object.key").alias("object_key"),
        F.when(size_text.rlike(r"^[0-9]+\z"), size_text.try_cast("long")).alias("size_bytes"),
        F.col("_rec.eventTime").alias("event_time_text"),
    )


def check_file_type(manifest: DataFrame) -> DataFrame:
    """``is_csv``: the key ends in exactly ``.csv`` (case-sensitive, not decoded)."""
    return manifest.select(
        "event_id", "received_at", "record_index", "object_key",
        ends_with_exact("object_key", CSV_SUFFIX).alias("is_csv"),
    )


def check_file_empty(manifest: DataFrame) -> DataFrame:
    """``is_empty``: the announced size is exactly zero bytes."""
    return manifest.select(
        "event_id", "received_at", "record_index", "size_bytes",
        (F.col("size_bytes") == 0).alias("is_empty"),
    )


def verdict_reason(key: Column, size: Column, check_malformed: bool = True) -> Column:
    """The first failing rule: malformed, invalid file type, empty file, else passed."""
    rules = [(~ends_with_exact(key, CSV_SUFFIX), INVALID_FILE_TYPE), (size == 0, EMPTY_FILE)]
    if check_malformed:
        rules.insert(0, (key.isNull() | size.isNull(), MALFORMED))
    chain = F
    for cond, reason in rules:
        chain = chain.when(cond, F.lit(reason))
    return chain.otherwise(F.lit(PASSED))


def _status(reason: Column) -> Column:
    return F.when(reason == PASSED, F.lit(200)).otherwise(F.lit(400)).cast("int")


def _message(reason: Column, key: Column) -> Column:
    return (
        F.when(reason == MALFORMED, F.lit("Malformed event"))
        .when(reason == INVALID_FILE_TYPE, F.concat(F.lit("Invalid file type: "), key))
        .when(reason == EMPTY_FILE, F.concat(F.lit("Empty file: "), key))
        .otherwise(F.concat(F.lit("Validation passed for "), key))
    )


def with_verdict(manifest: DataFrame, key: str = "object_key", size: str = "size_bytes", check_malformed: bool = True) -> DataFrame:
    """Add ``reason``, ``status_code`` (200 or 400) and a plain-text ``message``."""
    reason = verdict_reason(F.col(key), F.col(size), check_malformed)
    return (
        manifest.withColumn("reason", reason)
        .withColumn("status_code", _status(F.col("reason")))
        .withColumn("message", _message(F.col("reason"), F.col(key)))
    )


def validate_files(manifest: DataFrame) -> DataFrame:
    """Verdict for every announced record; repeated deliveries are kept."""
    return with_verdict(manifest).select(*S.MANIFEST_COLUMNS, "status_code", "message")


def passed_keys(manifest: DataFrame) -> DataFrame:
    """Distinct decoded keys of records that passed validation."""
    checked = with_verdict(manifest)
    return (
        checked.where(F.col("reason") == PASSED)
        .select(decode_object_key("object_key").alias(S.SOURCE_KEY))
        .distinct()
    )


def validate_listing(files: DataFrame) -> DataFrame:
    """Verdict for every object in a folder listing; content is not inspected."""
    checked = with_verdict(files, check_malformed=False)
    return checked.select("object_key", "bucket", "size_bytes", "status_code", "message")


def dedupe_arrival_events(events: DataFrame) -> DataFrame:
    """One row per notification id: first delivery time, delivery count and body.

    A plain aggregation, combined map-side, so an id delivered many times
    costs no more shuffle than one delivered once.
    """
    return events.groupBy("event_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("body").alias("body"),
    )


def announced_objects(manifest: DataFrame) -> DataFrame:
    """Decoded (bucket, key) pairs with the number of distinct notifications naming them."""
    return (
        manifest.where(F.col("bucket").isNotNull() & F.col("object_key").isNotNull())
        .select("bucket", decode_object_key("object_key").alias("object_key"), "event_id")
        .groupBy("bucket", "object_key")
        .agg(F.count_distinct("event_id").alias("announcements"))
    )


def reconcile_events_listing(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Objects announced but absent, and present but never announced.

    One row per (bucket, key) on either side: the number of notifications
    naming it, whether the listing holds it, and its listed size.
    """
    announced = announced_objects(manifest)
    listed = files.select("bucket", "object_key", F.col("size_bytes").alias("listed_size"), F.lit(True).alias("_listed"))
    joined = announced.join(listed, ["bucket", "object_key"], "full_outer")
    return joined.select(
        "bucket",
        "object_key",
        F.coalesce("announcements", F.lit(0)).cast("long").alias("announcements"),
        F.coalesce("_listed", F.lit(False)).alias("listed"),
        "listed_size",
    )


def split_header(line: Column) -> Column:
    """Split a CSV header line on commas outside quotes and unquote each name, as the CSV reader does."""
    quoted, plain = (F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CELLS), group) for group in (1, 2))
    return F.zip_with(quoted, plain, lambda q, p: F.concat(F.replace(q, F.lit('""'), F.lit('"')), p))


def header_names(content: Column) -> Column:
    """Column names in the first line of a CSV object's bytes.

    Bytes that are no UTF-8 stay as they are and affect no other object.
    """
    return split_header(F.regexp_replace(F.substring_index(content.cast("string"), "\n", 1), "\r$", ""))


def absent_names(header: Column, required: list[str] = REQUIRED_HEADER) -> Column:
    """The required names that a header lacks."""
    return F.filter(F.array(*[F.lit(c) for c in required]), lambda r: ~F.array_contains(header, r))


def check_csv_headers(files: DataFrame, required: list[str] = REQUIRED_HEADER) -> DataFrame:
    """Missing and extra header names of each landed ``.csv`` object that is not empty."""
    csv_files = files.where(ends_with_exact("object_key", CSV_SUFFIX) & (F.col("size_bytes") > 0))
    with_header = csv_files.select("object_key", header_names(F.col("content")).alias("_header"))
    missing = absent_names(F.col("_header"), required)
    extra = F.filter(F.col("_header"), lambda h: ~F.array_contains(F.array(*[F.lit(c) for c in required]), h))
    return with_header.select(
        "object_key",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (F.size(missing) == 0).alias("header_ok"),
    )


def file_outcomes(files: DataFrame) -> DataFrame:
    """What a load does with each landed object: ``loaded``, or the first reason against it."""
    checks = verdict_reason(F.col("object_key"), F.col("size_bytes"), check_malformed=False)
    lacking = F.size(absent_names(header_names(F.col("content")))) > 0
    outcome = F.when(checks != PASSED, checks).when(lacking, F.lit(MISSING_COLUMNS)).otherwise(F.lit(LOADED))
    return files.select("object_key", outcome.alias("outcome"))


def arrival_lag(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed object: first announcement, delay after it was written, and notifications naming it.

    Announced keys are decoded before matching bucket and key exactly. The
    announcements are aggregated to one row per object first, so the join is
    one-to-one whatever the number of redeliveries.
    """
    announced = (
        manifest.where(F.col("bucket").isNotNull() & F.col("object_key").isNotNull())
        .select("bucket", decode_object_key("object_key").alias("object_key"), "event_id", "received_at")
        .groupBy("bucket", "object_key")
        .agg(F.min("received_at").alias("first_announced_at"), F.count_distinct("event_id").alias("announcements"))
    )
    joined = files.select("bucket", "object_key", "last_modified").join(announced, ["bucket", "object_key"], "left")
    lag = F.unix_micros("first_announced_at") - F.unix_micros("last_modified")
    return joined.select(
        "bucket",
        "object_key",
        "last_modified",
        "first_announced_at",
        (lag / 1_000_000).alias("lag_seconds"),
        F.coalesce("announcements", F.lit(0)).cast("long").alias("announcements"),
    )


def delivery_delays(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of event time: records, records delivered late, and the worst delay.

    Each notification counts once, at its first delivery; records without a
    readable event time are left out. A record is late when it was delivered
    more than ``late_after_seconds`` after its event.
    """
    first = dedupe_arrival_events(events).select(
        "event_id", F.col("first_received_at").alias("received_at"), "body"
    )
    records = parse_arrival_events(first).withColumn("_event_ts", F.col("event_time_text").try_cast("timestamp"))
    # Days are counted from the epoch in UTC, whatever the session's time zone.
    timed = records.where(F.col("_event_ts").isNotNull()).select(
        F.date_from_unix_date(F.floor(F.unix_seconds("_event_ts") / 86400).cast("int")).alias("event_day"),
        ((F.unix_micros("received_at") - F.unix_micros("_event_ts")) / 1_000_000).alias("_delay"),
    )
    return timed.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("late_records"),
        F.max("_delay").alias("max_delay_seconds"),
    )
