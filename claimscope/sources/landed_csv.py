"""Landed provider CSV files, read by header name.

Landed files may order their columns differently, carry extra columns or lack
one, so every file's cells are placed by that file's own header: its first
line, as :func:`claimscope.operators.arrivals.check_csv_headers` judges it.
Each file is parsed once, a large one by many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice, zip_longest

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from claimscope import schema as S
from claimscope.functions import decimal_text, integer_text
from claimscope.functions.numeric import DECIMAL_PATTERN
from claimscope.session import run_dir
from claimscope.sources.csv_ranges import RANGE_BYTES, file_ranges, parsed_ranges

#: Records that are passed on together.
BATCH_RECORDS = 10_000

#: Column with the path of a record's file.
PATH = "_file_path"
# Scheme and authority of a file URI; "file:/x" and "file:///x" name the same path.
_URI_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?")


def _placed_fields(columns: Sequence[str]) -> pa.Schema:
    """One row for each data record, or one for a rejected file."""
    return pa.schema(
        [
            (PATH, pa.string()), ("record_number", pa.int64()), ("rejected", pa.bool_()),
            ("missing_columns", pa.list_(pa.string())), *((c, pa.string()) for c in columns),
        ]
    )


def place_by_header(ranges: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
    """Data records of CSV file ranges with the 13 needed columns, plus rejected files.

    A row with ``rejected`` true stands for a file whose header lacks needed
    columns (listed in ``missing_columns``); its records give no rows. The
    ``optional`` columns are found ignoring case, and null where a file lacks
    them, as are cells beyond the end of a short record.
    """
    schema = _placed_fields([*S.CURATED_INPUT_COLUMNS, *optional])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, number, header, records in parsed_ranges(batches):
            missing = [name for name in S.CSV_HEADER_NAMES if name not in header]
            if missing:
                if number == 0:
                    yield pa.RecordBatch.from_pylist([{PATH: path, "rejected": True, "missing_columns": missing}], schema=schema)
                continue
            folded = [name.lower() for name in header]
            places = [header.index(name) for name in S.CSV_HEADER_NAMES]
            places += [folded.index(name.lower()) if name.lower() in folded else None for name in optional]
            if number == 0:
                next(records, None)
                number = 1
            while chunk := list(islice(records, BATCH_RECORDS)):
                # The header fixes the least number of columns, whatever the records hold.
                cells = list(zip_longest(header, *chunk))
                n = len(chunk)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(path, n), pa.array(range(number, number + n), pa.int64()), pa.repeat(False, n),
                        pa.nulls(n, pa.list_(pa.string())),
                        *(pa.nulls(n, pa.string()) if at is None else pa.array(cells[at][1:], pa.string()) for at in places),
                    ],
                    schema=schema,
                )
                number += n

    return ranges.mapInArrow(place, from_arrow_schema(schema))


def with_source_key(records: DataFrame, folder_uri: str, key_map: DataFrame | None = None) -> DataFrame:
    """Attach each row's object key: the file's path below the folder, or its mapped key.

    ``key_map`` (file_name, object_key) maps stored names back to object keys
    when the store's keys could not be used as file names as they are.
    """
    prefix = _URI_SCHEME.sub("", folder_uri).rstrip("/") + "/"
    path = F.regexp_replace(PATH, _URI_SCHEME.pattern, "")
    relative = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(path)
    named = records.withColumn("_file_name", relative)
    if key_map is None:
        return named.withColumn(S.SOURCE_KEY, F.col("_file_name")).drop("_file_name", PATH)
    mapped = named.join(key_map.withColumnRenamed("file_name", "_file_name"), "_file_name", "left")
    return mapped.withColumn(S.SOURCE_KEY, F.coalesce("object_key", "_file_name")).drop(
        "_file_name", "object_key", PATH
    )


def is_null_token(col) -> F.Column:
    """Null or one of the texts a landed file uses for a missing value."""
    return col.isNull() | col.isin(*S.CSV_NULL_TOKENS)


def _typed(name: str) -> F.Column:
    raw, kind = F.col(name), S.RAW_SCHEMA[name].dataType
    readable = {T.LongType(): integer_text(raw), T.DoubleType(): decimal_text(raw)}.get(kind, F.lit(True))
    return F.when(~is_null_token(raw) & readable, raw.try_cast(kind)).alias(name)


def typed_rows(records: DataFrame, columns: Sequence[str] = (*S.CURATED_INPUT_COLUMNS, S.SOURCE_KEY)) -> DataFrame:
    """The given columns with their raw types, by default the 13 needed ones and ``source_key``.

    Null tokens become null; a numeric field that is not a number becomes null
    (and is reported by :func:`bad_fields`).
    """
    rows = records.where(~F.col("rejected"))
    return rows.select(*[F.col(c) if c == S.SOURCE_KEY else _typed(c) for c in columns])


def rejected_files(records: DataFrame) -> DataFrame:
    """Files skipped because their header lacks needed columns."""
    return records.where(F.col("rejected")).select(S.SOURCE_KEY, "missing_columns")


def bad_fields(records: DataFrame) -> DataFrame:
    """Every numeric field holding text that is neither a null token nor a number."""
    rows = records.where(~F.col("rejected"))
    stacked = rows.select(
        S.SOURCE_KEY,
        "record_number",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in S.CSV_NUMERIC_COLUMNS])
        ).alias("_f"),
    ).select(S.SOURCE_KEY, "record_number", "_f.column_name", "_f.raw_value")
    value = F.col("raw_value")
    number = F.when(F.col("column_name").isin(*S.CSV_INTEGER_COLUMNS), integer_text(value)).otherwise(decimal_text(value))
    return stacked.where(~is_null_token(value) & ~number)


def qualified_uri(spark: SparkSession, folder: str) -> str:
    """The folder as the file system names it, decoded (``file:/...``)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm.java.net.URLDecoder.decode(
        fs.makeQualified(path).toUri().toString().replace("+", "%2B"), "UTF-8"
    )


def read_landed_records(
    spark: SparkSession,
    folder: str,
    key_map: DataFrame | None = None,
    files: Sequence[str] | None = None,
    optional: Sequence[str] = (),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Records of every landed ``*.csv`` file below ``folder``, or of the given ``files`` in it, by header name.

    Files larger than ``range_bytes`` are read by one task for each such range.
    """
    placed = place_by_header(file_ranges(spark, files or folder, range_bytes), optional)
    return with_source_key(placed, qualified_uri(spark, folder), key_map)


def read_provider_csv(
    spark: SparkSession, folder: str, key_map: DataFrame | None = None, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Landed provider rows: the 13 needed columns by header name, raw types, source key."""
    return typed_rows(read_landed_records(spark, folder, key_map, range_bytes=range_bytes))


def read_raw_rows(spark: SparkSession, folder: str, key_map: DataFrame | None = None) -> DataFrame:
    """Landed provider rows with all 21 columns of the raw table, in stored order.

    The 13 needed columns are read as :func:`read_provider_csv` does. The
    others are found ignoring case; a column that a file lacks is null.
    """
    others = [c for c in S.RAW_COLUMNS if c not in (*S.CURATED_INPUT_COLUMNS, S.SOURCE_KEY)]
    return typed_rows(read_landed_records(spark, folder, key_map, optional=others), S.RAW_COLUMNS)


def scan_landed_files(
    spark: SparkSession,
    folder: str,
    report_path: str,
    key_map: DataFrame | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Landed provider rows as :func:`read_provider_csv` gives them, with reports on what could not be read.

    The files are parsed once, into ``records`` below ``report_path``. Beside
    it, ``rejected`` lists the files that lack needed columns, ``quarantine``
    the numeric fields that hold no number.
    """
    read_landed_records(spark, folder, key_map, files).write.mode("overwrite").parquet(f"{report_path}/records")
    records = spark.read.parquet(f"{report_path}/records")
    rejected_files(records).write.mode("overwrite").parquet(f"{report_path}/rejected")
    bad_fields(records).write.mode("overwrite").parquet(f"{report_path}/quarantine")
    return typed_rows(records)


# What the values of a column are at most: nothing, whole numbers, numbers, or other text.
_KINDS = ["string", "bigint", "double", "string"]
_INFERRED = pa.schema(
    [("layout", pa.int64()), ("cells", pa.list_(pa.string())), ("names", pa.list_(pa.string())), ("kinds", pa.list_(pa.int32()))]
)


def _kind(values: Sequence[str | None]) -> int:
    """The place in _KINDS of a column's values. Whole numbers have up to 18 digits, so that each fits."""
    filled = pa.array([v for v in values if v is not None and v not in S.CSV_NULL_TOKENS], pa.string())
    if not len(filled):
        return 0
    if pc.all(pc.match_substring_regex(filled, "^[+-]?[0-9]{1,18}$")).as_py():
        return 1
    return 2 if pc.all(pc.match_substring_regex(filled, DECIMAL_PATTERN)).as_py() else 3


def _with_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of every data record, and for each range a row with its header and what its columns hold."""
    for _, number, header, records in parsed_ranges(batches):
        layout = int.from_bytes(hashlib.md5(repr(header).encode()).digest()[:8], "big", signed=True)
        if number == 0:
            next(records, None)
        kinds = [0] * len(header)
        while chunk := list(islice(records, BATCH_RECORDS)):
            kinds = [max(kind, _kind(column[1:])) for kind, column in zip(kinds, zip_longest(header, *chunk))]
            yield pa.RecordBatch.from_pydict({"layout": [layout] * len(chunk), "cells": chunk, "names": [None] * len(chunk), "kinds": [None] * len(chunk)}, _INFERRED)
        yield pa.RecordBatch.from_pylist([{"layout": layout, "names": header, "kinds": kinds}], _INFERRED)


def read_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Exploratory read: every column that any file names, with types inferred from the data.

    Cells are placed by their own file's header; a column the file lacks is
    null, and so are the texts used for missing values. A column is ``bigint``
    or ``double`` if all its values are such numbers, else text. Columns come
    in alphabetical order; names that differ only in case get a numbered suffix.

    One parse stores the records and what each range's columns hold; the types
    are the greatest kinds over all ranges.
    """
    stored = run_dir(spark, "inferred")
    file_ranges(spark, folder).mapInArrow(_with_kinds, from_arrow_schema(_INFERRED)).write.parquet(stored)
    parsed = spark.read.parquet(stored)
    headers = parsed.where("names is not null").select("layout", "names", "kinds")
    kinds = headers.select(F.inline(F.arrays_zip("names", "kinds"))).where("names != ''").groupBy("names").agg(F.max("kinds"))
    # One row for each column of the result.
    found = sorted(map(tuple, kinds.collect()))
    if not found:
        return spark.createDataFrame([], T.StructType([]))
    wanted = F.array(*(F.lit(name) for name, _ in found))
    places = headers.dropDuplicates(["layout"]).select("layout", F.transform(wanted, lambda n: F.array_position("names", n).cast("int")).alias("places"))
    rows = parsed.where("cells is not null").select("layout", "cells").join(places, "layout")
    seen, columns = Counter(), []
    for i, (name, kind) in enumerate(found):
        seen[name.lower()] += 1
        output = name if seen[name.lower()] == 1 else f"{name}_{seen[name.lower()]}"
        value = F.get("cells", F.col("places")[i] - 1)
        columns.append(F.when(~is_null_token(value), value).try_cast(_KINDS[kind]).alias(output))
    return rows.select(columns)
