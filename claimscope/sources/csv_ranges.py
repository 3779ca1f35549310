"""Records of large and small CSV files, each file read by as many tasks as it has ranges.

A line end within quotes ends no record, so whether one begins at some place
depends on all quotes before it. A first pass over the ranges of a large file
notes for each how it ends, both if it begins within quotes and if it does not;
chained from range to range this tells where records begin. A task then parses
the records that begin in its range and reads on to the end of the last one.

Records end at a line feed, with or without a carriage return before it. A cell
that begins with a quote ends at the next single quote; two quotes stand for
one. Everything else is kept as it is. A quote that is never closed reaches to
the end of its file.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of the ranges that files are cut into. Smaller files are read whole by Spark.
RANGE_BYTES = 32 << 20
#: Tasks over the ranges of large files.
MOST_TASKS = 100_000

FILE_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,\n]*+'
_RECORD = rf"(?:{_CELL},)*+{_CELL}\n"
_RECORD_TEXT = re.compile(_RECORD)
_RECORD_BYTES = re.compile(_RECORD.encode())
#: From within quotes to the end of the cell.
_REST_OF_CELL = re.compile(rb'[^"]*+(?:""[^"]*+)*+"[^,\n]*+[,\n]')
#: The quoted and the plain part of each cell of a line that a comma was added to. Works in Java too.
CELLS = r'(?:"([^"]*+(?:""[^"]*+)*+)")?+([^,]*+),'
_CELLS = re.compile(CELLS)


def glob_escaped(path: str) -> str:
    """A file's path for a reader that takes patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def records(text: str) -> Iterator[list[str]]:
    """The cells of every record of a text that begins with one and ends with a line end; blank lines are none."""
    at = 0
    while at < len(text):
        end = text.find("\n", at)
        line = text[at:end]
        if '"' in line:
            found = _RECORD_TEXT.match(text, at)
            if found is None:
                text = text[:-1] + '"\n'
                found = _RECORD_TEXT.match(text, at)
            end = found.end() - 1
            yield [inner.replace('""', '"') + rest for inner, rest in _CELLS.findall(text[at:end].removesuffix("\r") + ",")]
        elif line and line != "\r":
            yield line.removesuffix("\r").split(",")
        at = end + 1


def first_record(data: bytes, inside: bool) -> int:
    """Where the first record begins in whole lines that may begin within quotes; -1 if they also end within quotes."""
    if not inside:
        return 0
    closed = _REST_OF_CELL.match(data)
    if closed and data[closed.end() - 1 : closed.end()] == b",":
        closed = _RECORD_BYTES.match(data, closed.end())
    return closed.end() if closed else -1


def outcome(data: bytes, inside: bool) -> tuple[bool, int]:
    """Whether whole lines end within quotes, and how many records that are not blank begin in them."""
    at, n = first_record(data, inside), 0
    if at < 0:
        return True, 0
    while found := _RECORD_BYTES.match(data, at):
        n += found.group() not in (b"\n", b"\r\n")
        at = found.end()
    return at < len(data), n + (at < len(data))


def _open(path: str) -> io.BufferedReader:
    scheme, name = re.match(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(.*)", path, re.DOTALL).groups()
    if scheme in (None, "file"):
        files, name = LocalFileSystem(), "/" + name.lstrip("/")
    else:
        files, name = FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
    return io.BufferedReader(files.open_input_file(name), 1 << 20)


def _lines(file: io.BufferedReader, start: int, end: int) -> bytes:
    """The whole lines that begin from `start` to before `end`."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline()
    begin = file.tell()
    if begin >= end:
        return b""
    data = file.read(end - begin)
    return data if data.endswith(b"\n") else data + file.readline()


def _ended(data: bytes) -> bytes:
    return data if data.endswith(b"\n") or not data else data + b"\n"


def _header(data: bytes, file: io.BufferedReader | None = None) -> bytes:
    """The first record of a file that begins with the given lines."""
    while (found := _RECORD_BYTES.match(data)) is None and file and (more := file.readline()):
        data += more
    return found.group() if found else data


def _read(path: str, start: int, end: int, inside: bool) -> tuple[bytes, bytes]:
    """The header record of a file, and all records that begin in a range of it."""
    with _open(path) as file:
        header = _header(file.readline(), file)
        data = _lines(file, start, end)
        at = first_record(data, inside)
        data, at = data[at:] if at >= 0 else b"", 0
        while at < len(data):
            if found := _RECORD_BYTES.match(data, at):
                at = found.end()
                continue
            # The last record goes on beyond the range.
            more = [file.readline()]
            while more[-1] and b'"' not in more[-1]:
                more.append(file.readline())
            data += b"".join(more)
            if not more[-1]:
                break
    return header, data


def parsed_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[str], Iterator[list[str]]]]:
    """For rows of :func:`file_ranges`: path, records of the file before the range, its header's cells, and its records."""
    for batch in batches:
        for path, content, start, end, inside, before in zip(*batch.columns):
            data = content.as_py()
            if data is None:
                header, data = _read(path.as_py(), start.as_py(), end.as_py(), inside.as_py())
            else:
                header = _header(_ended(data))
            # A blank first line is a header without names.
            names = next(records(_ended(header).decode("utf-8", "replace")), [""])
            yield path.as_py(), before.as_py(), names, records(_ended(data).decode("utf-8", "replace"))


def csv_headers(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(path, names) of each ``*.csv`` file that is not empty. Only the start of a file is read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with _open(path) as file:
                    names = next(records(_ended(_header(file.readline(), file)).decode("utf-8", "replace")), [""])
                yield pa.RecordBatch.from_pylist([{"path": path, "names": names}])

    files = spark.read.format("binaryFile").options(**FILE_OPTIONS).load(paths)
    return files.where("length > 0").select("path").mapInArrow(read, "path string, names array<string>")


def _outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with _open(row["path"]) as file:
                data = _lines(file, row["start"], row["end"])
            for inside in (False, True):
                row["open_after" if inside else "after"], row["open_n" if inside else "n"] = outcome(data, inside)
            yield pa.RecordBatch.from_pylist([row])


def _chained(table: pa.Table) -> pa.Table:
    """The ranges of one file with what is known at the beginning of each."""
    inside, before, rows = False, 0, []
    for row in sorted(table.to_pylist(), key=lambda r: r["start"]):
        rows.append({"path": row["path"], "start": row["start"], "end": row["end"], "inside": inside, "before": before})
        before += row["open_n" if inside else "n"]
        inside = row["open_after" if inside else "after"]
    return pa.Table.from_pylist(rows)


def file_ranges(spark: SparkSession, paths: str | Sequence[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The ranges of all ``*.csv`` files below folders, or of the files given, for :func:`parsed_ranges`.

    Files of up to ``range_bytes`` come whole, with their content. Larger ones
    are opened by the tasks themselves, which must be able to reach them
    through ``pyarrow.fs``.
    """
    files = spark.read.format("binaryFile").options(**FILE_OPTIONS).load(paths)
    small = files.where(F.col("length") <= range_bytes).select(
        "path", "content", F.lit(0).cast("long").alias("start"), F.col("length").alias("end"), F.lit(False).alias("inside"), F.lit(0).cast("long").alias("before")
    )
    large = files.where(F.col("length") > range_bytes).select("path", "length")
    n = large.agg(F.sum(F.ceil(F.col("length") / range_bytes))).first()[0]
    if not n:
        return small
    starts = large.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    cut = starts.select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    tasks = min(n, MOST_TASKS)
    known = (
        cut.repartition(tasks)
        .mapInArrow(_outcomes, "path string, start long, end long, after boolean, n long, open_after boolean, open_n long")
        .groupBy("path").applyInArrow(_chained, "path string, start long, end long, inside boolean, before long")
    )
    spread = known.repartition(tasks).select("path", F.lit(None).cast("binary").alias("content"), "start", "end", "inside", "before")
    return small.unionByName(spread)
