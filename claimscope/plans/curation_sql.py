"""Reference SQL for the curation, cleaning and profiling jobs, in DuckDB's dialect."""

from claimscope.plans.reports_sql import CURATED_CTE

SELECT_COLUMNS_SQL = """
SELECT rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_type, rndrng_prvdr_state_abrvtn,
  tot_mdcr_pymt_amt, tot_sbmtd_chrg, tot_mdcr_alowd_amt, tot_benes, tot_srvcs,
  bene_cc_ph_diabetes_v2_pct, bene_cc_ph_hypertension_v2_pct, bene_cc_ph_hf_nonihd_v2_pct, bene_cc_ph_ckd_v2_pct
FROM provider_rows"""


def _zero(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}"


FILL_NULLS_COLUMNS_SQL = f"""
SELECT rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_type, rndrng_prvdr_state_abrvtn,
  tot_mdcr_pymt_amt, tot_sbmtd_chrg, tot_mdcr_alowd_amt, tot_benes, tot_srvcs,
  {_zero('bene_cc_ph_diabetes_v2_pct')}, {_zero('bene_cc_ph_hypertension_v2_pct')},
  {_zero('bene_cc_ph_hf_nonihd_v2_pct')}, {_zero('bene_cc_ph_ckd_v2_pct')}
FROM provider_rows"""

# Every missing value filled: 0 for numbers, '0' for text.
FILLED_ALL_CTE = f"""
filled_all AS (
  SELECT COALESCE(rndrng_npi, 0) AS rndrng_npi,
    COALESCE(rndrng_prvdr_last_org_name, '0') AS rndrng_prvdr_last_org_name,
    COALESCE(rndrng_prvdr_type, '0') AS rndrng_prvdr_type,
    COALESCE(rndrng_prvdr_state_abrvtn, '0') AS rndrng_prvdr_state_abrvtn,
    {_zero('tot_mdcr_pymt_amt')}, {_zero('tot_sbmtd_chrg')}, {_zero('tot_mdcr_alowd_amt')},
    COALESCE(tot_benes, 0) AS tot_benes, {_zero('tot_srvcs')},
    {_zero('bene_cc_ph_diabetes_v2_pct')}, {_zero('bene_cc_ph_hypertension_v2_pct')},
    {_zero('bene_cc_ph_hf_nonihd_v2_pct')}, {_zero('bene_cc_ph_ckd_v2_pct')}
  FROM provider_rows
)"""

FILL_NULLS_ALL_SQL = "WITH" + FILLED_ALL_CTE + " SELECT * FROM filled_all"

CAST_TO_INT_SQL = """
SELECT rndrng_npi, tot_srvcs AS tot_srvcs_raw,
  CASE WHEN isnan(tot_srvcs) OR trunc(tot_srvcs) < -2147483648 OR trunc(tot_srvcs) > 2147483647 THEN NULL
       ELSE CAST(trunc(tot_srvcs) AS INTEGER) END AS tot_srvcs
FROM provider_rows"""


def _round(c: str) -> str:
    return f"CAST(TRY_CAST(CAST(CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS VARCHAR) AS DECIMAL(38,2)) AS DOUBLE) AS {c}"


ROUND_MONEY_SQL = f"""
SELECT rndrng_npi, {_round('tot_mdcr_pymt_amt')}, {_round('tot_sbmtd_chrg')}, {_round('tot_mdcr_alowd_amt')}
FROM provider_rows"""

FORMAT_CURRENCY_SQL = """
SELECT rndrng_npi,
  CASE WHEN tot_mdcr_pymt_amt IS NULL OR isnan(tot_mdcr_pymt_amt) THEN NULL
       ELSE '$' || format('{:,.2f}', tot_mdcr_pymt_amt) END AS payment_text
FROM provider_rows"""

CATALOG_SCAN_SQL = "SELECT * FROM provider_rows"

CURATE_PROVIDERS_SQL = "WITH" + CURATED_CTE + " SELECT * FROM curated"

# The curated table as a state-partitioned folder gives it back: empty state reads as null.
PARTITIONED_READ_BACK_SQL = (
    "WITH"
    + CURATED_CTE
    + """
SELECT * REPLACE (NULLIF(rndrng_prvdr_state_abrvtn, '') AS rndrng_prvdr_state_abrvtn) FROM curated"""
)

# The same after a CSV file, in which the texts for a missing value read as null, as does NaN.
RELEASE_READ_BACK_SQL = f"""
SELECT * REPLACE (
  {", ".join(f"CASE WHEN {c} NOT IN ('', 'NA', 'NULL', 'NaN') THEN {c} END AS {c}" for c in ("rndrng_prvdr_last_org_name", "rndrng_prvdr_type", "rndrng_prvdr_state_abrvtn"))},
  {", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in ("tot_mdcr_pymt_amt", "tot_sbmtd_chrg", "tot_mdcr_alowd_amt"))}
) FROM ({PARTITIONED_READ_BACK_SQL}) AS stored"""

CLEANED_CTE = (
    FILLED_ALL_CTE
    + """,
cleaned AS (
  SELECT rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_type, rndrng_prvdr_state_abrvtn,
    tot_mdcr_pymt_amt, tot_sbmtd_chrg, tot_mdcr_alowd_amt, tot_benes, CAST(trunc(tot_srvcs) AS BIGINT) AS tot_srvcs,
    bene_cc_ph_diabetes_v2_pct, bene_cc_ph_hypertension_v2_pct, bene_cc_ph_hf_nonihd_v2_pct, bene_cc_ph_ckd_v2_pct,
    tot_mdcr_pymt_amt > (SELECT quantile_cont(tot_mdcr_pymt_amt, 0.99) FROM filled_all) AS is_high_cost_outlier
  FROM filled_all
)"""
)

CLEAN_PROVIDERS_SQL = "WITH" + CLEANED_CTE + " SELECT * FROM cleaned"

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 14 AS n_columns FROM provider_rows"

SCHEMA_REPORT_SQL = """
SELECT * FROM (VALUES
  (1, 'rndrng_npi', 'bigint'), (2, 'rndrng_prvdr_last_org_name', 'string'), (3, 'rndrng_prvdr_type', 'string'),
  (4, 'rndrng_prvdr_state_abrvtn', 'string'), (5, 'tot_mdcr_pymt_amt', 'double'), (6, 'tot_sbmtd_chrg', 'double'),
  (7, 'tot_mdcr_alowd_amt', 'double'), (8, 'tot_benes', 'bigint'), (9, 'tot_srvcs', 'int'),
  (10, 'bene_cc_ph_diabetes_v2_pct', 'double'), (11, 'bene_cc_ph_hypertension_v2_pct', 'double'),
  (12, 'bene_cc_ph_hf_nonihd_v2_pct', 'double'), (13, 'bene_cc_ph_ckd_v2_pct', 'double'),
  (14, 'is_high_cost_outlier', 'boolean')
) AS t(position, column_name, data_type)"""

_RAW_TEXT = [
    "rndrng_prvdr_last_org_name", "rndrng_prvdr_first_name", "rndrng_prvdr_crdntls", "rndrng_prvdr_ent_cd",
    "rndrng_prvdr_city", "rndrng_prvdr_state_abrvtn", "rndrng_prvdr_zip5", "rndrng_prvdr_type", "source_key",
]
_RAW_WHOLE = ["rndrng_npi", "tot_hcpcs_cds", "tot_benes"]
_RAW_DOUBLE = [
    "tot_srvcs", "tot_sbmtd_chrg", "tot_mdcr_alowd_amt", "tot_mdcr_pymt_amt", "bene_avg_age",
    "bene_cc_ph_diabetes_v2_pct", "bene_cc_ph_hypertension_v2_pct", "bene_cc_ph_hf_nonihd_v2_pct", "bene_cc_ph_ckd_v2_pct",
]

NULL_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_count FROM provider_rows" for c in _RAW_TEXT + _RAW_WHOLE]
    + [f"SELECT '{c}' AS column_name, count_if({c} IS NULL OR isnan({c})) AS null_count FROM provider_rows" for c in _RAW_DOUBLE]
)

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS v FROM provider_rows) t"""
    for c in ["tot_mdcr_pymt_amt", "tot_benes", "tot_srvcs"]
)

PREVIEW_ROWS_SQL = """
SELECT * FROM provider_rows
ORDER BY rndrng_npi NULLS FIRST, source_key NULLS FIRST, rndrng_prvdr_last_org_name NULLS FIRST,
  rndrng_prvdr_first_name NULLS FIRST, rndrng_prvdr_crdntls NULLS FIRST, rndrng_prvdr_ent_cd NULLS FIRST,
  rndrng_prvdr_city NULLS FIRST, rndrng_prvdr_state_abrvtn NULLS FIRST, rndrng_prvdr_zip5 NULLS FIRST,
  rndrng_prvdr_type NULLS FIRST, tot_hcpcs_cds NULLS FIRST, tot_benes NULLS FIRST, tot_srvcs NULLS FIRST,
  tot_sbmtd_chrg NULLS FIRST, tot_mdcr_alowd_amt NULLS FIRST, tot_mdcr_pymt_amt NULLS FIRST, bene_avg_age NULLS FIRST,
  bene_cc_ph_diabetes_v2_pct NULLS FIRST, bene_cc_ph_hypertension_v2_pct NULLS FIRST,
  bene_cc_ph_hf_nonihd_v2_pct NULLS FIRST, bene_cc_ph_ckd_v2_pct NULLS FIRST
LIMIT 5"""

EXPLORE_RAW_FILE_SQL = """
SELECT count(*) AS n_rows, 21 AS n_columns,
  ['rndrng_npi', 'rndrng_prvdr_last_org_name', 'rndrng_prvdr_first_name', 'rndrng_prvdr_crdntls',
   'rndrng_prvdr_ent_cd', 'rndrng_prvdr_city', 'rndrng_prvdr_state_abrvtn', 'rndrng_prvdr_zip5',
   'rndrng_prvdr_type', 'tot_hcpcs_cds', 'tot_benes', 'tot_srvcs', 'tot_sbmtd_chrg', 'tot_mdcr_alowd_amt',
   'tot_mdcr_pymt_amt', 'bene_avg_age', 'bene_cc_ph_diabetes_v2_pct', 'bene_cc_ph_hypertension_v2_pct',
   'bene_cc_ph_hf_nonihd_v2_pct', 'bene_cc_ph_ckd_v2_pct', 'source_key'] AS column_names
FROM provider_rows"""
