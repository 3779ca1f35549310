"""Reference SQL for the cost and year comparisons, provider history and label spelling, in DuckDB's dialect."""

from claimscope.plans.arrivals_sql import ANNOUNCED_AT_CTE, LATEST_ORDER, LATEST_PROVIDER_PER_NPI_SQL
from claimscope.plans.reports_sql import CENTS_EXPR, CURATED_CTE, curated_cte

STATE_COST_PER_BENEFICIARY_SQL = f"""
WITH latest AS ({LATEST_PROVIDER_PER_NPI_SQL}),
cents AS (
  SELECT rndrng_prvdr_state_abrvtn, CASE WHEN tot_benes IS NOT NULL THEN {CENTS_EXPR} END AS c, tot_benes FROM latest
),
totals AS (
  SELECT rndrng_prvdr_state_abrvtn, count(*) AS providers, sum(c) AS c, sum(tot_benes) FILTER (c IS NOT NULL) AS b
  FROM cents GROUP BY 1
)
SELECT rndrng_prvdr_state_abrvtn, providers, CAST(c AS DOUBLE) / 100 AS total_payment, CAST(b AS BIGINT) AS total_beneficiaries,
  CASE WHEN b > 0 THEN CAST(sign(c) * ((2 * abs(c) + b) // (2 * b)) AS DOUBLE) / 100 END AS payment_per_beneficiary
FROM totals"""

STATE_COST_INDEX_SQL = f"""
WITH latest AS ({LATEST_PROVIDER_PER_NPI_SQL}),
costs AS (SELECT * FROM latest WHERE NOT isnan(tot_mdcr_pymt_amt) AND tot_benes > 0),
rates AS (SELECT rndrng_prvdr_type AS specialty, sum(tot_mdcr_pymt_amt) / sum(tot_benes) AS rate FROM costs GROUP BY 1)
SELECT rndrng_prvdr_state_abrvtn, CAST(sum(tot_benes) AS BIGINT) AS beneficiaries, sum(tot_mdcr_pymt_amt) AS actual_payment,
  sum(tot_benes * rate) AS expected_payment,
  CASE WHEN sum(tot_benes * rate) <> 0 THEN sum(tot_mdcr_pymt_amt) / sum(tot_benes * rate) END AS cost_index
FROM costs JOIN rates ON rndrng_prvdr_type IS NOT DISTINCT FROM specialty GROUP BY 1"""

PROVIDER_HISTORY_SQL = (
    "WITH"
    + ANNOUNCED_AT_CTE
    + f""",
kept AS (SELECT * FROM timed QUALIFY row_number() OVER (PARTITION BY rndrng_npi, announced_at ORDER BY {LATEST_ORDER}) = 1),"""
    + curated_cte("kept", also=", announced_at")
    + """,
compared AS (
  SELECT *, CAST({name: rndrng_prvdr_last_org_name, kind: rndrng_prvdr_type, state: rndrng_prvdr_state_abrvtn,
    payment: tot_mdcr_pymt_amt, charges: tot_sbmtd_chrg, allowed: tot_mdcr_alowd_amt, patients: tot_benes, services: tot_srvcs,
    diabetes: bene_cc_ph_diabetes_v2_pct, hypertension: bene_cc_ph_hypertension_v2_pct,
    failure: bene_cc_ph_hf_nonihd_v2_pct, kidney: bene_cc_ph_ckd_v2_pct} AS VARCHAR) AS content FROM curated
),
versions AS (
  SELECT * FROM compared
  QUALIFY lag(content) OVER (PARTITION BY rndrng_npi ORDER BY announced_at NULLS FIRST) IS DISTINCT FROM content
)
SELECT rndrng_npi, row_number() OVER w AS version, announced_at AS valid_from, lead(announced_at) OVER w AS valid_to,
  lead(announced_at) OVER w IS NULL AS is_current, * EXCLUDE (rndrng_npi, announced_at, content)
FROM versions WINDOW w AS (PARTITION BY rndrng_npi ORDER BY announced_at NULLS FIRST)"""
)


def _spelling_ctes(column: str, name: str) -> str:
    """CTEs that map each tidied spelling of a column to the commonest one of its label."""
    tidy = f"NULLIF(regexp_replace(trim({column}, ' '), ' +', ' ', 'g'), '')"
    return f""",
{name}_counts AS (SELECT {tidy} AS spelling, count(*) AS n FROM curated GROUP BY 1),
{name} AS (
  SELECT spelling, first_value(spelling) OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) AS chosen
  FROM {name}_counts WHERE spelling IS NOT NULL
)"""


STANDARDIZE_PROVIDER_LABELS_SQL = (
    "WITH"
    + CURATED_CTE
    + _spelling_ctes("rndrng_prvdr_type", "specialties")
    + _spelling_ctes("rndrng_prvdr_state_abrvtn", "states")
    + """
SELECT curated.* REPLACE (specialties.chosen AS rndrng_prvdr_type, states.chosen AS rndrng_prvdr_state_abrvtn)
FROM curated
LEFT JOIN specialties ON specialties.spelling = regexp_replace(trim(rndrng_prvdr_type, ' '), ' +', ' ', 'g')
LEFT JOIN states ON states.spelling = regexp_replace(trim(rndrng_prvdr_state_abrvtn, ' '), ' +', ' ', 'g')"""
)

PAYMENT_CONCENTRATION_SQL = f"""
WITH latest AS ({LATEST_PROVIDER_PER_NPI_SQL}),
ranked AS (
  SELECT rndrng_prvdr_type AS kind, tot_mdcr_pymt_amt AS x, count(*) OVER (PARTITION BY rndrng_prvdr_type) AS n,
    row_number() OVER (PARTITION BY rndrng_prvdr_type ORDER BY tot_mdcr_pymt_amt) AS i
  FROM latest WHERE tot_mdcr_pymt_amt >= 0 AND NOT isnan(tot_mdcr_pymt_amt)
)
SELECT kind AS rndrng_prvdr_type, max(n) AS providers, sum(x) AS total_payment,
  CASE WHEN sum(x) > 0 THEN COALESCE(sum(x) FILTER (i > n - ceil(n / 100)), 0) / sum(x) END AS top_1pct_share,
  CASE WHEN sum(x) > 0 THEN COALESCE(sum(x) FILTER (i > n - ceil(n / 10)), 0) / sum(x) END AS top_10pct_share,
  CASE WHEN sum(x) > 0 THEN sum((2 * i - n - 1) * x) / (max(n) * sum(x)) END AS gini
FROM ranked GROUP BY 1"""

# One row per provider and service year; 2023 is the year of the raw provider table.
PROVIDER_YEARS_CTE = f"""
WITH latest AS ({LATEST_PROVIDER_PER_NPI_SQL}),
yearly AS (
  SELECT rndrng_npi, service_year, rndrng_prvdr_type, tot_mdcr_pymt_amt, tot_benes
  FROM (SELECT DISTINCT * FROM provider_years WHERE service_year < 2023) AS earlier
  UNION ALL SELECT rndrng_npi, 2023, rndrng_prvdr_type, tot_mdcr_pymt_amt, tot_benes FROM latest
)"""

LASTING_OUTLIERS_SQL = (
    PROVIDER_YEARS_CTE
    + """,
paid AS (
  SELECT rndrng_npi, service_year, CASE WHEN isnan(tot_mdcr_pymt_amt) THEN 0 ELSE COALESCE(tot_mdcr_pymt_amt, 0) END AS x FROM yearly
),
limits AS (SELECT service_year, quantile_cont(x, 0.99) AS most FROM paid GROUP BY 1),
flagged AS (SELECT rndrng_npi, service_year FROM paid JOIN limits USING (service_year) WHERE x > most),
runs AS (
  SELECT rndrng_npi, count(*) AS length
  FROM (SELECT rndrng_npi, service_year - row_number() OVER (PARTITION BY rndrng_npi ORDER BY service_year) AS run FROM flagged) AS numbered
  GROUP BY rndrng_npi, run
)
SELECT rndrng_npi, (SELECT count(*) FROM paid WHERE paid.rndrng_npi = flagged.rndrng_npi) AS years_present, count(*) AS years_flagged,
  (SELECT max(length) FROM runs WHERE runs.rndrng_npi = flagged.rndrng_npi) AS longest_run, max(service_year) AS last_flagged
FROM flagged GROUP BY 1"""
)

YEARLY_COST_CHANGE_SQL = (
    PROVIDER_YEARS_CTE
    + """,
curated AS (SELECT * FROM yearly WHERE NOT isnan(tot_mdcr_pymt_amt) AND tot_benes > 0)"""
    + _spelling_ctes("rndrng_prvdr_type", "specialties")
    + """,
named AS (
  SELECT rndrng_npi, service_year, chosen AS kind, tot_mdcr_pymt_amt AS p, tot_benes AS b
  FROM curated LEFT JOIN specialties ON spelling = regexp_replace(trim(rndrng_prvdr_type, ' '), ' +', ' ', 'g')
),
met AS (
  SELECT COALESCE(n.service_year, o.service_year + 1) AS service_year, COALESCE(n.kind, o.kind) AS kind, n.p AS p1, n.b AS b1, o.p AS p0, o.b AS b0
  FROM named AS n FULL JOIN named AS o
    ON n.rndrng_npi = o.rndrng_npi AND n.kind IS NOT DISTINCT FROM o.kind AND n.service_year = o.service_year + 1
)
SELECT service_year, kind AS rndrng_prvdr_type, COALESCE(sum(p1), 0) AS total_payment, COALESCE(sum(p0), 0) AS previous_payment,
  COALESCE(sum(p1) FILTER (p0 IS NULL), 0) AS joined_payment, COALESCE(sum(p0) FILTER (p1 IS NULL), 0) AS left_payment,
  COALESCE(sum((b1 - b0) * (p0 / b0 + p1 / b1) / 2), 0) AS volume_change, COALESCE(sum((p1 / b1 - p0 / b0) * (b0 + b1) / 2), 0) AS rate_change
FROM met WHERE service_year BETWEEN 2022 AND 2023 GROUP BY 1, 2"""
)

SPECIALTY_COST_TREND_SQL = f"""
WITH history AS ({PROVIDER_HISTORY_SQL}),
versions AS (
  SELECT rndrng_npi AS npi, version, rndrng_prvdr_type AS kind, {CENTS_EXPR} AS c,
    valid_from AT TIME ZONE 'UTC' AS since, valid_to AT TIME ZONE 'UTC' AS until FROM history
),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(since)), date_trunc('month', max(since)), INTERVAL 1 MONTH)) AS month FROM versions
),
at_end AS (
  SELECT month, versions.* FROM months JOIN versions
    ON (since IS NULL OR since < month + INTERVAL 1 MONTH) AND (until IS NULL OR until >= month + INTERVAL 1 MONTH)
),
at_start AS (
  SELECT month, versions.* FROM months JOIN versions ON (since IS NULL OR since < month) AND (until IS NULL OR until >= month)
),
pairs AS (
  SELECT month, npi, e.version AS v1, s.version AS v0, e.kind AS k1, s.kind AS k0, e.c AS c1, s.c AS c0
  FROM at_end e FULL JOIN at_start s USING (month, npi)
),
sides AS (
  SELECT month, npi, k1 AS kind, true AS stands, v0 IS NULL AS is_new, v0 <> v1 AS restated, c1 AS now, CASE WHEN k0 IS NOT DISTINCT FROM k1 THEN c0 END AS before
  FROM pairs WHERE v1 IS NOT NULL
  UNION ALL
  SELECT month, npi, k0, false, false, true, NULL, c0 FROM pairs WHERE v0 IS NOT NULL AND k0 IS DISTINCT FROM k1
)
SELECT CAST(month AS DATE) AS month, kind AS rndrng_prvdr_type, count(*) FILTER (stands) AS providers,
  CAST(sum(now) AS DOUBLE) / 100 AS total_payment,
  COALESCE(CAST(sum(now) FILTER (is_new) AS DOUBLE), 0) / 100 AS new_payment,
  count(*) FILTER (restated) AS restated_providers,
  COALESCE(CAST(sum(COALESCE(now, 0) - COALESCE(before, 0)) FILTER (restated) AS DOUBLE), 0) / 100 AS restated_change
FROM sides GROUP BY ALL"""
