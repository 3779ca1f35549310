"""Small hand-written provider and arrival rows with the awkward cases.

All names, keys and amounts are made up for the tests.
"""

from claimscope import schema as S

# npi, name, specialty, state, payment, services, diabetes %
PROVIDERS = [
    (1, "Adams", "Cardiology", "CA", 1033737.00, 10.9, 25.0),
    (2, 'Clinic "B", LLC', "Cardiology", "CA", 1033737.01, 20.0, None),
    (3, "Chen", "Cardiology", "TX", None, 30.5, 40.0),
    (4, None, "Podiatry", "TX", 100.00, None, None),
    (5, "Diaz", "Podiatry", None, 100.01, 11.0, 0.0),
    (6, "Evans", None, "NY", 50.00, 0.9, 75.0),
]


def provider_frame(spark, rows=PROVIDERS):
    """A raw provider table (21 columns) holding the given rows."""
    full = []
    for npi, name, specialty, state, payment, services, diabetes in rows:
        full.append(
            (
                npi, name, "First", "MD", "I", "City", state, "01234", specialty, 3, 20, services,
                1000.0, 900.0, payment, 70.0, diabetes, 50.0, None, 10.0, f"raw/file_{npi % 2}.csv",
            )
        )
    return spark.createDataFrame(full, S.RAW_SCHEMA)
