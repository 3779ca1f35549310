"""Notification parsing agrees with a plain Python reading of generated bodies.

The bodies, keys and buckets are made up for the test.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimscope import schema as S
from claimscope.operators.arrivals import parse_arrival_events

keys = st.one_of(st.none(), st.text(alphabet="abc/._+%-CSV", min_size=0, max_size=12))
# "missing" stands for a record whose object has no size field at all.
sizes = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=10**12),
    st.integers(min_value=0, max_value=10**6).map(str),
    st.floats(min_value=0, max_value=1e6, allow_nan=False).map(lambda f: f + 0.5),
    st.just("n/a"),
    st.just("missing"),
)
records = st.fixed_dictionaries(
    {"key": keys, "size": sizes, "bucket": st.one_of(st.none(), st.sampled_from(["landing-a", "landing-b"]))}
)
bodies = st.one_of(
    st.none(),
    st.just("{not json"),
    st.just('{"Event": "TestEvent"}'),
    st.lists(records, min_size=0, max_size=3).map(
        lambda rs: json.dumps(
            {
                "Records": [
                    {"s3": {"bucket": {"name": r["bucket"]}, "object": {k: v for k, v in (("key", r["key"]), ("size", r["size"])) if v != "missing"}}}
                    for r in rs
                ]
            }
        )
    ),
)


def _expected(event_id, body):
    try:
        recs = json.loads(body)["Records"] if body is not None else None
    except (ValueError, KeyError, TypeError):
        recs = None
    if not recs:
        return [(event_id, None, None, None, None)]
    out = []
    for i, rec in enumerate(recs):
        size = rec["s3"]["object"].get("size")
        if isinstance(size, bool) or not (isinstance(size, int) or (isinstance(size, str) and size.isdigit())):
            size = None
        out.append((event_id, i, rec["s3"]["bucket"]["name"], rec["s3"]["object"].get("key"), None if size is None else int(size)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies, min_size=1, max_size=40))
def test_manifest_matches_python(spark, generated):
    t = dt.datetime(2024, 3, 1, 12, 0)
    events = spark.createDataFrame([(f"e{i}", t, b) for i, b in enumerate(generated)], S.LANDING_EVENTS_SCHEMA)
    got = sorted(
        (r.event_id, r.record_index, r.bucket, r.object_key, r.size_bytes) for r in parse_arrival_events(events).collect()
    )
    want = sorted(row for i, b in enumerate(generated) for row in _expected(f"e{i}", b))
    assert got == want
