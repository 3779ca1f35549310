"""Reference SQL for the cost reports, in DuckDB's dialect.

Each statement states what a report returns, over the raw tables registered
as views under their own names (``provider_rows`` and so on). Tests run them
in DuckDB and compare with the Spark jobs.
"""

# Curated provider rows: NaN as null, condition percentages filled, services truncated, fixed flag.
def curated_cte(source: str = "provider_rows", also: str = "") -> str:
    """A ``curated`` CTE over raw provider rows read from ``source``, with the columns that ``also`` adds."""
    return f"""
curated AS (
  SELECT
    rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_type, rndrng_prvdr_state_abrvtn,
    CASE WHEN isnan(tot_mdcr_pymt_amt) THEN NULL ELSE tot_mdcr_pymt_amt END AS tot_mdcr_pymt_amt,
    CASE WHEN isnan(tot_sbmtd_chrg) THEN NULL ELSE tot_sbmtd_chrg END AS tot_sbmtd_chrg,
    CASE WHEN isnan(tot_mdcr_alowd_amt) THEN NULL ELSE tot_mdcr_alowd_amt END AS tot_mdcr_alowd_amt,
    tot_benes,
    CASE WHEN isnan(tot_srvcs) OR trunc(tot_srvcs) < -2147483648 OR trunc(tot_srvcs) > 2147483647 THEN NULL
         ELSE CAST(trunc(tot_srvcs) AS INTEGER) END AS tot_srvcs,
    CASE WHEN bene_cc_ph_diabetes_v2_pct IS NULL OR isnan(bene_cc_ph_diabetes_v2_pct) THEN 0.0 ELSE bene_cc_ph_diabetes_v2_pct END AS bene_cc_ph_diabetes_v2_pct,
    CASE WHEN bene_cc_ph_hypertension_v2_pct IS NULL OR isnan(bene_cc_ph_hypertension_v2_pct) THEN 0.0 ELSE bene_cc_ph_hypertension_v2_pct END AS bene_cc_ph_hypertension_v2_pct,
    CASE WHEN bene_cc_ph_hf_nonihd_v2_pct IS NULL OR isnan(bene_cc_ph_hf_nonihd_v2_pct) THEN 0.0 ELSE bene_cc_ph_hf_nonihd_v2_pct END AS bene_cc_ph_hf_nonihd_v2_pct,
    CASE WHEN bene_cc_ph_ckd_v2_pct IS NULL OR isnan(bene_cc_ph_ckd_v2_pct) THEN 0.0 ELSE bene_cc_ph_ckd_v2_pct END AS bene_cc_ph_ckd_v2_pct,
    COALESCE(tot_mdcr_pymt_amt > 1033737 AND NOT isnan(tot_mdcr_pymt_amt), FALSE) AS is_high_cost_outlier{also}
  FROM {source}
)"""


CURATED_CTE = curated_cte()

# Cents of each payment, rounded half away from zero from its shortest decimal text.
CENTS_EXPR = "CAST(TRY_CAST(CAST(tot_mdcr_pymt_amt AS VARCHAR) AS DECIMAL(38,2)) * 100 AS HUGEINT)"


def _cost_summary(keys: str, count_name: str, source: str = "curated") -> str:
    return f"""
SELECT {keys}, count(*) AS {count_name},
  CASE WHEN count(c) > 0 THEN CAST(sign(sum(c)) * ((2 * abs(sum(c)) + count(c)) // (2 * count(c))) AS DOUBLE) / 100 END AS avg_payment,
  CAST(sum(c) AS DOUBLE) / 100 AS total_payment
FROM (SELECT *, {CENTS_EXPR} AS c FROM {source}) t
GROUP BY {keys}"""


GROUP_COST_SUMMARY_SQL = "WITH" + CURATED_CTE + _cost_summary("rndrng_prvdr_type", "row_count")

SPECIALTY_STATE_COST_SUMMARY_SQL = "WITH" + CURATED_CTE + _cost_summary(
    "rndrng_prvdr_type, rndrng_prvdr_state_abrvtn", "row_count"
)

TOP_SPECIALTIES_BY_COST_SQL = (
    "WITH"
    + CURATED_CTE
    + ", summary AS ("
    + _cost_summary("rndrng_prvdr_type", "provider_count")
    + """)
SELECT * FROM summary
ORDER BY avg_payment DESC NULLS LAST, rndrng_prvdr_type ASC NULLS LAST LIMIT 10"""
)

# The processed table read back: null and empty state come back as null.
TOP_STATES_BY_COST_SQL = (
    "WITH"
    + CURATED_CTE
    + ", processed AS (SELECT * REPLACE (NULLIF(rndrng_prvdr_state_abrvtn, '') AS rndrng_prvdr_state_abrvtn) FROM curated)"
    + ", summary AS ("
    + _cost_summary("rndrng_prvdr_state_abrvtn", "total_provider", "processed")
    + """)
SELECT * FROM summary
ORDER BY total_payment DESC NULLS LAST, rndrng_prvdr_state_abrvtn ASC NULLS LAST LIMIT 10"""
)


def _outlier_summary(key: str) -> str:
    return (
        "WITH"
        + CURATED_CTE
        + f"""
SELECT {key}, count(*) AS row_count, count_if(is_high_cost_outlier) AS outliers,
  CAST(count_if(is_high_cost_outlier) AS DOUBLE) / count(*) AS outlier_share
FROM curated GROUP BY {key}"""
    )


STATE_OUTLIER_SUMMARY_SQL = _outlier_summary("rndrng_prvdr_state_abrvtn")
SPECIALTY_OUTLIER_SUMMARY_SQL = _outlier_summary("rndrng_prvdr_type")

CONDITION_PROFILE_BY_SPECIALTY_SQL = (
    "WITH"
    + CURATED_CTE
    + """
SELECT rndrng_prvdr_type, count(*) AS row_count,
  avg(bene_cc_ph_diabetes_v2_pct) AS avg_diabetes_pct,
  avg(bene_cc_ph_hypertension_v2_pct) AS avg_hypertension_pct,
  avg(bene_cc_ph_hf_nonihd_v2_pct) AS avg_hf_nonihd_pct,
  avg(bene_cc_ph_ckd_v2_pct) AS avg_ckd_pct
FROM curated GROUP BY rndrng_prvdr_type"""
)

# Zero-filled payments and '0' for a missing specialty, as the cleaned table has them.
FILLED_CTE = """
filled AS (
  SELECT rndrng_npi, COALESCE(rndrng_prvdr_type, '0') AS rndrng_prvdr_type,
    CASE WHEN tot_mdcr_pymt_amt IS NULL OR isnan(tot_mdcr_pymt_amt) THEN 0.0 ELSE tot_mdcr_pymt_amt END AS tot_mdcr_pymt_amt
  FROM provider_rows
)"""

GROUP_MEAN_SQL = "WITH" + FILLED_CTE + """
SELECT rndrng_prvdr_type, avg(tot_mdcr_pymt_amt) AS mean_payment FROM filled GROUP BY rndrng_prvdr_type"""

TOP_SPECIALTIES_BY_MEAN_SQL = GROUP_MEAN_SQL + """
ORDER BY mean_payment DESC, rndrng_prvdr_type ASC LIMIT 10"""

TOP_SPECIALTIES_FORMATTED_SQL = f"""
SELECT rndrng_prvdr_type, '$' || format('{{:,.2f}}', mean_payment) AS mean_payment
FROM ({TOP_SPECIALTIES_BY_MEAN_SQL}) t"""

COMPARE_SPECIALTY_RANKINGS_SQL = (
    "WITH"
    + CURATED_CTE
    + ", summary AS ("
    + _cost_summary("rndrng_prvdr_type", "row_count")
    + """),
means AS (
  SELECT rndrng_prvdr_type,
    avg(CASE WHEN tot_mdcr_pymt_amt IS NULL OR isnan(tot_mdcr_pymt_amt) THEN 0.0 ELSE tot_mdcr_pymt_amt END) AS mean_payment
  FROM provider_rows WHERE rndrng_prvdr_type IS NOT NULL GROUP BY rndrng_prvdr_type
),
a AS (SELECT rndrng_prvdr_type, CAST(row_number() OVER (ORDER BY avg_payment DESC NULLS LAST, rndrng_prvdr_type) AS INTEGER) AS avg_rank
      FROM summary WHERE rndrng_prvdr_type IS NOT NULL),
m AS (SELECT rndrng_prvdr_type, CAST(row_number() OVER (ORDER BY mean_payment DESC, rndrng_prvdr_type) AS INTEGER) AS mean_rank FROM means)
SELECT a.rndrng_prvdr_type, avg_rank, mean_rank, mean_rank - avg_rank AS rank_change
FROM a JOIN m USING (rndrng_prvdr_type)"""
)

EXACT_QUANTILE_SQL = """
SELECT 'tot_mdcr_pymt_amt' AS column_name, 0.99 AS q,
  quantile_cont(CASE WHEN tot_mdcr_pymt_amt IS NULL OR isnan(tot_mdcr_pymt_amt) THEN 0.0 ELSE tot_mdcr_pymt_amt END, 0.99) AS value
FROM provider_rows"""

SPECIALTY_PAYMENT_QUANTILES_SQL = (
    "WITH"
    + CURATED_CTE
    + """
SELECT rndrng_prvdr_type, count(tot_mdcr_pymt_amt) AS n,
  quantile_cont(tot_mdcr_pymt_amt, 0.25) AS p25, quantile_cont(tot_mdcr_pymt_amt, 0.5) AS p50,
  quantile_cont(tot_mdcr_pymt_amt, 0.75) AS p75, quantile_cont(tot_mdcr_pymt_amt, 0.99) AS p99
FROM curated GROUP BY rndrng_prvdr_type"""
)

SPECIALTY_PERCENTILE_FLAGS_SQL = "WITH" + FILLED_CTE + """,
limits AS (SELECT rndrng_prvdr_type, quantile_cont(tot_mdcr_pymt_amt, 0.99) AS specialty_p99 FROM filled GROUP BY rndrng_prvdr_type)
SELECT rndrng_npi, rndrng_prvdr_type, tot_mdcr_pymt_amt, specialty_p99, tot_mdcr_pymt_amt > specialty_p99 AS is_specialty_outlier
FROM filled JOIN limits USING (rndrng_prvdr_type)"""

FLAG_PERCENTILE_SQL = "WITH" + FILLED_CTE + """,
limit_value AS (SELECT quantile_cont(tot_mdcr_pymt_amt, 0.99) AS threshold FROM filled)
SELECT rndrng_npi, tot_mdcr_pymt_amt, threshold, tot_mdcr_pymt_amt > threshold AS is_high_cost_outlier
FROM filled, limit_value"""

FLAG_FIXED_THRESHOLD_SQL = """
SELECT rndrng_npi, CASE WHEN isnan(tot_mdcr_pymt_amt) THEN NULL ELSE tot_mdcr_pymt_amt END AS tot_mdcr_pymt_amt,
  COALESCE(tot_mdcr_pymt_amt > 1033737 AND NOT isnan(tot_mdcr_pymt_amt), FALSE) AS is_high_cost_outlier
FROM provider_rows"""

COMPARE_OUTLIER_THRESHOLDS_SQL = "WITH" + FILLED_CTE + """,
limit_value AS (SELECT quantile_cont(tot_mdcr_pymt_amt, 0.99) AS p99 FROM filled)
SELECT 1033737.0 AS fixed_threshold, p99,
  count_if(tot_mdcr_pymt_amt > 1033737.0) AS flagged_fixed,
  count_if(tot_mdcr_pymt_amt > p99) AS flagged_p99,
  count_if(tot_mdcr_pymt_amt > 1033737.0 AND tot_mdcr_pymt_amt > p99) AS flagged_both
FROM filled, limit_value GROUP BY p99"""

OUTLIER_COUNT_SQL = "WITH" + FILLED_CTE + ", " + CURATED_CTE.strip() + """,
limit_value AS (SELECT quantile_cont(tot_mdcr_pymt_amt, 0.99) AS p99 FROM filled)
SELECT (SELECT count_if(is_high_cost_outlier) FROM curated) AS fixed_outliers,
       (SELECT count_if(tot_mdcr_pymt_amt > p99) FROM filled, limit_value) AS percentile_outliers"""

COST_EFFICIENCY_BY_SPECIALTY_SQL = (
    "WITH"
    + CURATED_CTE
    + """
SELECT rndrng_prvdr_type, count(*) AS row_count,
  sum(tot_mdcr_pymt_amt) FILTER (WHERE tot_mdcr_pymt_amt IS NOT NULL AND tot_benes IS NOT NULL)
    / NULLIF(sum(tot_benes) FILTER (WHERE tot_mdcr_pymt_amt IS NOT NULL AND tot_benes IS NOT NULL), 0) AS payment_per_beneficiary,
  sum(tot_mdcr_pymt_amt) FILTER (WHERE tot_mdcr_pymt_amt IS NOT NULL AND tot_srvcs IS NOT NULL)
    / NULLIF(sum(tot_srvcs) FILTER (WHERE tot_mdcr_pymt_amt IS NOT NULL AND tot_srvcs IS NOT NULL), 0) AS payment_per_service,
  sum(tot_mdcr_alowd_amt) FILTER (WHERE tot_mdcr_alowd_amt IS NOT NULL AND tot_sbmtd_chrg IS NOT NULL)
    / NULLIF(sum(tot_sbmtd_chrg) FILTER (WHERE tot_mdcr_alowd_amt IS NOT NULL AND tot_sbmtd_chrg IS NOT NULL), 0) AS allowed_to_submitted
FROM curated GROUP BY rndrng_prvdr_type"""
)

STATE_SPECIALTY_OUTLIER_CONCENTRATION_SQL = (
    "WITH"
    + CURATED_CTE
    + """,
pairs AS (
  SELECT rndrng_prvdr_state_abrvtn, rndrng_prvdr_type, count(*) AS outliers
  FROM curated WHERE is_high_cost_outlier GROUP BY ALL
)
SELECT rndrng_prvdr_state_abrvtn, rndrng_prvdr_type, outliers,
  outliers / sum(outliers) OVER (PARTITION BY rndrng_prvdr_state_abrvtn) AS outlier_share,
  CAST(row_number() OVER (PARTITION BY rndrng_prvdr_state_abrvtn ORDER BY outliers DESC, rndrng_prvdr_type ASC NULLS LAST) AS INTEGER) AS rank_in_state
FROM pairs"""
)

ENTITY_TYPE_COST_SUMMARY_SQL = """WITH by_entity AS (
  SELECT rndrng_prvdr_ent_cd, CASE WHEN isnan(tot_mdcr_pymt_amt) THEN NULL ELSE tot_mdcr_pymt_amt END AS tot_mdcr_pymt_amt
  FROM provider_rows
)""" + _cost_summary("rndrng_prvdr_ent_cd", "row_count", "by_entity")

TOP_PROVIDERS_BY_SPECIALTY_SQL = """
SELECT rndrng_prvdr_type, CAST(rank AS INTEGER) AS rank, rndrng_npi, tot_mdcr_pymt_amt, rndrng_prvdr_state_abrvtn FROM (
  SELECT rndrng_prvdr_type, rndrng_npi, tot_mdcr_pymt_amt, rndrng_prvdr_state_abrvtn,
    row_number() OVER (PARTITION BY rndrng_prvdr_type
                       ORDER BY tot_mdcr_pymt_amt DESC, rndrng_npi, source_key, rndrng_prvdr_state_abrvtn NULLS FIRST) AS rank
  FROM provider_rows WHERE tot_mdcr_pymt_amt IS NOT NULL AND NOT isnan(tot_mdcr_pymt_amt)
) t WHERE rank <= 3"""
