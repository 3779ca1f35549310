"""Reference SQL for the final results of the streaming jobs, in DuckDB's dialect.

Each statement gives what the stream's result must equal once the whole input
has been consumed.
"""

from claimscope.plans.arrivals_sql import FIRST_DELIVERY_MANIFEST_CTE, VERDICT_CTE
from claimscope.plans.loads_sql import INGEST_VALIDATED_FILES_SQL
from claimscope.plans.reports_sql import CENTS_EXPR, CURATED_CTE

STREAM_STATE_TOTALS_SQL = (
    "WITH"
    + CURATED_CTE
    + f"""
SELECT rndrng_prvdr_state_abrvtn, count(*) AS row_count, CAST(sum({CENTS_EXPR}) AS DOUBLE) / 100 AS total_payment
FROM curated GROUP BY rndrng_prvdr_state_abrvtn"""
)

_VERDICTS = "WITH" + FIRST_DELIVERY_MANIFEST_CTE + "," + VERDICT_CTE

STREAM_VALIDATE_ARRIVALS_SQL = (
    _VERDICTS
    + """
SELECT CASE WHEN reason = 'passed' THEN 200 ELSE 400 END AS status_code, reason, count(*) AS records
FROM verdicts GROUP BY ALL"""
)

STREAM_HOURLY_VERDICTS_SQL = (
    _VERDICTS
    + """
SELECT date_trunc('hour', TRY_CAST(event_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS event_hour, reason, count(*) AS records
FROM verdicts GROUP BY ALL"""
)

# The validated rows as the partitioned table gives them back: empty state reads as null.
STREAM_INGEST_VALIDATED_SQL = (
    "SELECT * REPLACE (NULLIF(rndrng_prvdr_state_abrvtn, '') AS rndrng_prvdr_state_abrvtn) FROM ("
    + INGEST_VALIDATED_FILES_SQL
    + ") t"
)
