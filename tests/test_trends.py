"""Monthly payment trend on a few provider versions made up for the tests."""

import datetime as dt

from claimscope import schema as S
from claimscope.operators.trends import restatements, specialty_trend, standing_versions

VERSIONS = f"{S.NPI} long, version int, valid_from timestamp, valid_to timestamp, {S.SPECIALTY} string, {S.PAYMENT} double"


def _history(spark, providers):
    """Versions from (first day of standing or null, specialty, payment) lists."""
    rows = []
    for npi, states in enumerate(providers):
        ends = [since for since, _, _ in states[1:]] + [None]
        rows += [(npi, i + 1, since, end, kind, paid) for i, ((since, kind, paid), end) in enumerate(zip(states, ends))]
    return spark.createDataFrame(rows, VERSIONS)


def test_parts_of_each_month_add_up(spark):
    day = lambda month, day=9: dt.datetime(2024, month, day)
    standing = standing_versions(_history(spark, [
        [(None, "A", 1.005), (day(1), "A", 5.0), (day(3), "B", 7.0)],
        [(day(1), "A", None)],
        # Two versions of one month: only the later one stands at its end.
        [(day(1), "B", 2.0), (day(4, 2), "A", 99.0), (day(4, 3), None, 3.0)],
    ]))
    a, b = (2, 5.0), (1, 2.0)
    assert {tuple(r) for r in specialty_trend(standing).collect()} == {
        (dt.date(2024, 1, 1), "A", *a, 0.0, 1, 3.99), (dt.date(2024, 1, 1), "B", *b, 2.0, 0, 0.0),
        (dt.date(2024, 2, 1), "A", *a, 0.0, 0, 0.0), (dt.date(2024, 2, 1), "B", *b, 0.0, 0, 0.0),
        (dt.date(2024, 3, 1), "A", 1, None, 0.0, 1, -5.0), (dt.date(2024, 3, 1), "B", 2, 9.0, 0.0, 1, 7.0),
        (dt.date(2024, 4, 1), "A", 1, None, 0.0, 0, 0.0), (dt.date(2024, 4, 1), "B", 1, 7.0, 0.0, 1, -2.0),
        (dt.date(2024, 4, 1), None, 1, 3.0, 0.0, 1, 3.0),
    }
    assert {tuple(r)[1:] for r in restatements(standing).collect()} == {(0, "A", "A", 1.01, 5.0), (0, "A", "B", 5.0, 7.0), (2, "B", None, 2.0, 3.0)}


def test_without_announcements_there_are_no_months(spark):
    assert specialty_trend(standing_versions(_history(spark, [[(None, "A", 1.0)]]))).isEmpty()
    assert specialty_trend(standing_versions(_history(spark, []))).isEmpty()
