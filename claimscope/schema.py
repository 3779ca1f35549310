"""Column names and schemas of the provider cost workload.

The raw provider table carries 21 columns; curation keeps 13 of them and adds
an outlier flag. Names are lower case throughout.
"""

from __future__ import annotations

from pyspark.sql import types as T

NPI = "rndrng_npi"
LAST_ORG_NAME = "rndrng_prvdr_last_org_name"
SPECIALTY = "rndrng_prvdr_type"
STATE = "rndrng_prvdr_state_abrvtn"
PAYMENT = "tot_mdcr_pymt_amt"
CHARGES = "tot_sbmtd_chrg"
ALLOWED = "tot_mdcr_alowd_amt"
BENEFICIARIES = "tot_benes"
SERVICES = "tot_srvcs"
SOURCE_KEY = "source_key"
OUTLIER_FLAG = "is_high_cost_outlier"

# The four chronic-condition percentages that curation fills with zero.
CONDITION_COLUMNS = [
    "bene_cc_ph_diabetes_v2_pct",
    "bene_cc_ph_hypertension_v2_pct",
    "bene_cc_ph_hf_nonihd_v2_pct",
    "bene_cc_ph_ckd_v2_pct",
]

# The 13 columns curation keeps, in output order.
CURATED_INPUT_COLUMNS = [
    NPI,
    LAST_ORG_NAME,
    SPECIALTY,
    STATE,
    PAYMENT,
    CHARGES,
    ALLOWED,
    BENEFICIARIES,
    SERVICES,
    *CONDITION_COLUMNS,
]

CURATED_COLUMNS = [*CURATED_INPUT_COLUMNS, OUTLIER_FLAG]

MONEY_COLUMNS = [PAYMENT, CHARGES, ALLOWED]
TEXT_COLUMNS = [LAST_ORG_NAME, SPECIALTY, STATE]

# Fixed payment threshold above which the curation job flags a provider.
DEFAULT_OUTLIER_THRESHOLD = 1033737.0

RAW_SCHEMA = T.StructType(
    [
        T.StructField(NPI, T.LongType()),
        T.StructField(LAST_ORG_NAME, T.StringType()),
        T.StructField("rndrng_prvdr_first_name", T.StringType()),
        T.StructField("rndrng_prvdr_crdntls", T.StringType()),
        T.StructField("rndrng_prvdr_ent_cd", T.StringType()),
        T.StructField("rndrng_prvdr_city", T.StringType()),
        T.StructField(STATE, T.StringType()),
        T.StructField("rndrng_prvdr_zip5", T.StringType()),
        T.StructField(SPECIALTY, T.StringType()),
        T.StructField("tot_hcpcs_cds", T.LongType()),
        T.StructField(BENEFICIARIES, T.LongType()),
        T.StructField(SERVICES, T.DoubleType()),
        T.StructField(CHARGES, T.DoubleType()),
        T.StructField(ALLOWED, T.DoubleType()),
        T.StructField(PAYMENT, T.DoubleType()),
        T.StructField("bene_avg_age", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in CONDITION_COLUMNS],
        T.StructField(SOURCE_KEY, T.StringType()),
    ]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# The 13 columns as they arrive from a raw table, before curation.
SELECTED_SCHEMA = T.StructType([RAW_SCHEMA[c] for c in CURATED_INPUT_COLUMNS])

CURATED_SCHEMA = T.StructType(
    [
        *[
            T.StructField(c, T.IntegerType() if c == SERVICES else RAW_SCHEMA[c].dataType)
            for c in CURATED_INPUT_COLUMNS
        ],
        T.StructField(OUTLIER_FLAG, T.BooleanType()),
    ]
)

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.LongType() if f.name == SERVICES else f.dataType)
        for f in CURATED_SCHEMA.fields
    ]
)

# CSV header names of the 13 needed columns, as the published provider file spells them.
CSV_HEADER_NAMES = [
    "Rndrng_NPI",
    "Rndrng_Prvdr_Last_Org_Name",
    "Rndrng_Prvdr_Type",
    "Rndrng_Prvdr_State_Abrvtn",
    "Tot_Mdcr_Pymt_Amt",
    "Tot_Sbmtd_Chrg",
    "Tot_Mdcr_Alowd_Amt",
    "Tot_Benes",
    "Tot_Srvcs",
    "Bene_CC_PH_Diabetes_V2_Pct",
    "Bene_CC_PH_Hypertension_V2_Pct",
    "Bene_CC_PH_HF_NonIHD_V2_Pct",
    "Bene_CC_PH_CKD_V2_Pct",
]

# Texts that a landed CSV uses for a missing value.
CSV_NULL_TOKENS = ["", "NA", "NULL", "NaN"]

# Columns of the landed CSV parsed as whole numbers; the other numeric ones are decimals.
CSV_INTEGER_COLUMNS = [NPI, BENEFICIARIES]
CSV_NUMERIC_COLUMNS = [NPI, PAYMENT, CHARGES, ALLOWED, BENEFICIARIES, SERVICES, *CONDITION_COLUMNS]

EVENT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("eventTime", T.StringType()),
        T.StructField(
            "s3",
            T.StructType(
                [
                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField(
                        "object",
                        T.StructType(
                            [
                                T.StructField("key", T.StringType()),
                                # Kept as text so both 123 and "123" can be accepted.
                                T.StructField("size", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)
EVENT_BODY_SCHEMA = T.StructType([T.StructField("Records", T.ArrayType(EVENT_RECORD_SCHEMA))])

LANDING_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

MANIFEST_COLUMNS = ["event_id", "received_at", "record_index", "bucket", "object_key", "size_bytes"]
