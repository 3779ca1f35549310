"""Column functions: money rounding, currency text, safe casts, key decoding."""

import math

from claimscope.functions import (
    decode_object_key,
    decode_path_uri,
    truncate_to_int,
)


def test_truncate_to_int_never_fails(spark):
    df = spark.createDataFrame([(10.9,), (0.9,), (-2.9,), (3e9,), (-3e9,), (float("nan"),), (None,), (2147483647.9,)], "x double")
    got = [r[0] for r in df.select(truncate_to_int("x")).collect()]
    assert got == [10, 0, -2, None, None, None, None, 2147483647]


def test_key_decoding(spark):
    df = spark.createDataFrame([("raw/a+b%20c%C3%A9.csv", "file:/x/a%20b+c%25.csv"), ("100%", "file:/x/p.csv")], "k string, p string")
    rows = df.select(decode_object_key("k"), decode_path_uri("p")).collect()
    assert rows[0][0] == "raw/a b cé.csv" and rows[0][1] == "file:/x/a b+c%.csv"
    assert rows[1][0] == "100%"
