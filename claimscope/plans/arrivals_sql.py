"""Reference SQL for the arrival checks and provider identity jobs, in DuckDB's dialect."""

from pyspark.sql.types import DoubleType

from claimscope.schema import RAW_SCHEMA


# One row per announced record; malformed or empty bodies give one row of nulls.
def manifest_cte(source: str = "landing_events") -> str:
    """A ``manifest`` CTE (and its helpers) over notifications read from ``source``."""
    return f"""
parsed AS (
  SELECT event_id, received_at,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(json_extract(body, '$.Records')) = 'ARRAY'
         THEN json_extract(body, '$.Records') END AS recs
  FROM {source}
),
indexed AS (
  SELECT event_id, received_at, recs,
    unnest(CASE WHEN recs IS NULL OR json_array_length(recs) = 0 THEN [NULL::BIGINT]
                ELSE range(json_array_length(recs)::BIGINT) END) AS i
  FROM parsed
),
records AS (
  SELECT event_id, received_at, CAST(i AS INTEGER) AS record_index,
    CASE WHEN i IS NOT NULL THEN json_extract(recs, '$[' || i || ']') END AS rec
  FROM indexed
),
manifest AS (
  SELECT event_id, received_at, record_index,
    json_extract_string(rec, '$.eventTime') AS event_time,
    json_extract_string(rec, '$.s3.bucket.name') AS bucket,
    json_extract_string(rec, '$.s3.object.key') AS object_key,
    CASE WHEN json_type(json_extract(rec, '$.s3.object.size')) IN ('BIGINT', 'UBIGINT')
           OR regexp_full_match(json_extract_string(rec, '$.s3.object.size'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(rec, '$.s3.object.size') AS BIGINT) END AS size_bytes
  FROM records
)"""


MANIFEST_CTE = manifest_cte()

PARSE_ARRIVAL_EVENTS_SQL = (
    "WITH" + MANIFEST_CTE + " SELECT event_id, received_at, record_index, bucket, object_key, size_bytes FROM manifest"
)

CHECK_FILE_TYPE_SQL = (
    "WITH" + MANIFEST_CTE + " SELECT event_id, received_at, record_index, object_key, suffix(object_key, '.csv') AS is_csv FROM manifest"
)

CHECK_FILE_EMPTY_SQL = (
    "WITH" + MANIFEST_CTE + " SELECT event_id, received_at, record_index, size_bytes, size_bytes = 0 AS is_empty FROM manifest"
)

VERDICT_CTE = """
verdicts AS (
  SELECT *,
    CASE WHEN object_key IS NULL OR size_bytes IS NULL THEN 'malformed'
         WHEN NOT suffix(object_key, '.csv') THEN 'invalid_file_type'
         WHEN size_bytes = 0 THEN 'empty_file' ELSE 'passed' END AS reason
  FROM manifest
)"""

VALIDATE_FILES_SQL = (
    "WITH"
    + MANIFEST_CTE
    + ","
    + VERDICT_CTE
    + """
SELECT event_id, received_at, record_index, bucket, object_key, size_bytes,
  CASE WHEN reason = 'passed' THEN 200 ELSE 400 END AS status_code,
  CASE reason WHEN 'malformed' THEN 'Malformed event'
              WHEN 'invalid_file_type' THEN 'Invalid file type: ' || object_key
              WHEN 'empty_file' THEN 'Empty file: ' || object_key
              ELSE 'Validation passed for ' || object_key END AS message
FROM verdicts"""
)

VALIDATE_LISTING_SQL = """
SELECT object_key, bucket, size_bytes,
  CASE WHEN suffix(object_key, '.csv') AND size_bytes <> 0 THEN 200 ELSE 400 END AS status_code,
  CASE WHEN NOT suffix(object_key, '.csv') THEN 'Invalid file type: ' || object_key
       WHEN size_bytes = 0 THEN 'Empty file: ' || object_key
       ELSE 'Validation passed for ' || object_key END AS message
FROM landing_files"""

DEDUPE_ARRIVAL_EVENTS_SQL = """
SELECT event_id, min(received_at) AS first_received_at, count(*) AS deliveries, max(body) AS body
FROM landing_events GROUP BY event_id"""

# Keys as announced are form-encoded: '+' is a space, %XX are UTF-8 bytes.
DECODE_KEY = "url_decode(replace(object_key, '+', ' '))"

RECONCILE_EVENTS_LISTING_SQL = (
    "WITH"
    + MANIFEST_CTE
    + f""",
announced AS (
  SELECT bucket, {DECODE_KEY} AS object_key, count(DISTINCT event_id) AS announcements
  FROM manifest WHERE bucket IS NOT NULL AND object_key IS NOT NULL GROUP BY ALL
)
SELECT COALESCE(a.bucket, f.bucket) AS bucket, COALESCE(a.object_key, f.object_key) AS object_key,
  COALESCE(a.announcements, 0) AS announcements, f.object_key IS NOT NULL AS listed, f.size_bytes AS listed_size
FROM announced a FULL OUTER JOIN landing_files f ON a.bucket = f.bucket AND a.object_key = f.object_key"""
)

DUPLICATE_NPI_REPORT_SQL = """
SELECT rndrng_npi, count(*) AS row_count, count(DISTINCT provider_rows) AS distinct_rows,
  count(DISTINCT source_key) AS source_files
FROM provider_rows GROUP BY rndrng_npi HAVING count(*) >= 2"""

ANNOUNCED_AT_CTE = (
    MANIFEST_CTE
    + f""",
announced AS (
  SELECT {DECODE_KEY} AS source_key, max(received_at) AS announced_at
  FROM manifest WHERE object_key IS NOT NULL GROUP BY ALL
),
timed AS (SELECT p.*, a.announced_at FROM provider_rows p LEFT JOIN announced a USING (source_key))"""
)


def _desc(c: str, floating: bool = False) -> str:
    v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if floating else c
    return f"{v} DESC NULLS LAST"


_DOUBLES = [f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, DoubleType)]

# Latest announcement first; rows that differ only by null against NaN come NaN first.
LATEST_ORDER = ", ".join(
    [
        "announced_at DESC NULLS LAST",
        "source_key DESC NULLS LAST",
        _desc("tot_mdcr_pymt_amt", True),
        *[_desc(c, c in _DOUBLES) for c in RAW_SCHEMA.fieldNames()],
        *[f"{c} DESC NULLS LAST" for c in _DOUBLES],
    ]
)

LATEST_PROVIDER_PER_NPI_SQL = (
    "WITH"
    + ANNOUNCED_AT_CTE
    + f"""
SELECT * EXCLUDE (announced_at, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY rndrng_npi ORDER BY {LATEST_ORDER}) AS rn FROM timed
) t WHERE rn = 1"""
)

ARRIVAL_LAG_BY_FILE_SQL = (
    "WITH"
    + MANIFEST_CTE
    + f""",
announced AS (
  SELECT bucket, {DECODE_KEY} AS object_key, min(received_at) AS first_announced_at, count(DISTINCT event_id) AS announcements
  FROM manifest WHERE bucket IS NOT NULL AND object_key IS NOT NULL GROUP BY ALL
)
SELECT f.bucket, f.object_key, f.last_modified, a.first_announced_at,
  (epoch_us(a.first_announced_at) - epoch_us(f.last_modified)) / 1000000.0 AS lag_seconds,
  COALESCE(a.announcements, 0) AS announcements
FROM landing_files f LEFT JOIN announced a ON a.bucket = f.bucket AND a.object_key = f.object_key"""
)

# The manifest of first deliveries only: each notification once.
FIRST_DELIVERY_MANIFEST_CTE = manifest_cte(
    "(SELECT event_id, min(received_at) AS received_at, max(body) AS body FROM landing_events GROUP BY event_id) d"
)

LATE_NOTIFICATIONS_BY_DAY_SQL = (
    "WITH"
    + FIRST_DELIVERY_MANIFEST_CTE
    + """,
timed AS (
  SELECT TRY_CAST(event_time AS TIMESTAMPTZ) AS event_ts, received_at FROM manifest
)
SELECT CAST(date_trunc('day', event_ts AT TIME ZONE 'UTC') AS DATE) AS event_day, count(*) AS records,
  count_if((epoch_us(received_at) - epoch_us(event_ts)) / 1000000.0 > 3600) AS late_records,
  max((epoch_us(received_at) - epoch_us(event_ts)) / 1000000.0) AS max_delay_seconds
FROM timed WHERE event_ts IS NOT NULL GROUP BY 1"""
)
