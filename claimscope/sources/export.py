"""Headed CSV export of cleaned provider rows, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options that make text round-trip exactly: quotes doubled, edge spaces kept,
# quoted fields may span lines, and null written as a marker of control
# characters, so that empty text and every printable text stay what they are.
_CSV_OPTIONS = {
    "nullValue": "\x01null\x01",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headed CSV part files without an index column.

    Fields holding commas, quotes or line ends are quoted with quotes doubled;
    text keeps its edge spaces. A folder of part files is written, one per
    task, so the export is as parallel as the data.
    """
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its header and the given types."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )
