"""Reference SQL for the load and audit jobs, in DuckDB's dialect."""

from claimscope.plans.arrivals_sql import (
    ANNOUNCED_AT_CTE, DECODE_KEY, LATEST_ORDER, LATEST_PROVIDER_PER_NPI_SQL, MANIFEST_CTE, VERDICT_CTE,
)
from claimscope.plans.reports_sql import curated_cte

LOAD_AUDIT_SQL = """
SELECT count(*) AS source_rows, count(*) AS loaded_rows,
  count(rndrng_npi) - count(DISTINCT rndrng_npi) AS duplicate_keys,
  CASE WHEN count(*) > 0 AND count(rndrng_npi) = count(DISTINCT rndrng_npi) THEN 'SUCCEEDED' ELSE 'FAILED' END AS status
FROM provider_rows"""

LOAD_AND_AUDIT_SQL = """
SELECT CASE WHEN count(*) > 0 AND count(rndrng_npi) = count(DISTINCT rndrng_npi) THEN 'SUCCEEDED' ELSE 'FAILED' END AS run_status,
  CASE WHEN count(*) > 0 AND count(rndrng_npi) = count(DISTINCT rndrng_npi) THEN NULL ELSE 'audit' END AS failed_stage,
  count(*) AS source_rows, count(*) AS loaded_rows,
  count(rndrng_npi) - count(DISTINCT rndrng_npi) AS duplicate_keys
FROM provider_rows"""

AUDIT_LOAD_BY_STATE_SQL = """
SELECT NULLIF(rndrng_prvdr_state_abrvtn, '') AS rndrng_prvdr_state_abrvtn, count(*) AS source_rows,
  count(*) AS loaded_rows, 'match' AS status
FROM provider_rows GROUP BY 1"""

INGEST_VALIDATED_FILES_SQL = (
    "WITH"
    + MANIFEST_CTE
    + ","
    + VERDICT_CTE
    + f""",
passed AS (SELECT DISTINCT {DECODE_KEY} AS source_key FROM verdicts WHERE reason = 'passed'),
accepted AS (SELECT * FROM provider_rows WHERE source_key IN (SELECT source_key FROM passed)),"""
    + curated_cte("accepted")
    + " SELECT * FROM curated"
)

UPSERT_PROVIDERS_SQL = (
    "WITH latest AS ("
    + LATEST_PROVIDER_PER_NPI_SQL
    + "),"
    + curated_cte("latest")
    + " SELECT * FROM curated"
)

WITHDRAW_FILES_SQL = (
    "WITH"
    + ANNOUNCED_AT_CTE
    + f""",
latest AS (
  SELECT * FROM timed WHERE ends_with(source_key, '.csv')
  QUALIFY row_number() OVER (PARTITION BY rndrng_npi ORDER BY {LATEST_ORDER}) = 1
),"""
    + curated_cte("latest")
    + " SELECT * REPLACE (NULLIF(rndrng_prvdr_state_abrvtn, '') AS rndrng_prvdr_state_abrvtn) FROM curated"
)
