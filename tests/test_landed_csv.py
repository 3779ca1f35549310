"""Landed CSV read by header name, whole and in ranges.

The provider rows are made up for the tests.
"""

import csv
import io
import os
import random

import pytest

from claimscope import schema as S
from claimscope.operators.arrivals import check_csv_headers
from claimscope.plans.landing import load_release
from claimscope.session import run_dir
from claimscope.sources.landed_csv import (
    bad_fields, read_csv_inferred, read_landed_records, read_provider_csv, rejected_files, scan_landed_files,
)
from claimscope.streaming.ingest import stream_ingest_folder

HEADER = S.CSV_HEADER_NAMES


def _line(values):
    return ",".join(values)


@pytest.fixture(scope="module")
def landing(spark):
    folder = run_dir(spark, "landed-test").replace("file:", "")
    os.makedirs(os.path.join(folder, "raw"))
    order = list(reversed(HEADER)) + ["Extra_Col"]
    big = [_line(order)]
    for i in range(3000):
        row = {h: f"{i}" for h in HEADER}
        row["Rndrng_Prvdr_Last_Org_Name"] = f'"Clinic ""{i}"", LLC"' if i % 7 == 0 else f" Name {i} "
        row["Tot_Mdcr_Pymt_Amt"] = "n/a" if i % 500 == 0 else ("NA" if i % 11 == 0 else f"{i}.25")
        row["Tot_Benes"] = "12.5" if i == 42 else f"{i}"
        big.append(_line([row[h] for h in reversed(HEADER)] + ["x"]))
    with open(os.path.join(folder, "raw", "big file.csv"), "w", newline="") as fh:
        fh.write("\r\n".join(big) + "\r\n")
    with open(os.path.join(folder, "raw", "short.csv"), "w") as fh:
        fh.write(_line(HEADER[1:]) + "\n" + _line(["1"] * 12) + "\n")
    with open(os.path.join(folder, "raw", "skip.CSV"), "w") as fh:
        fh.write(_line(HEADER) + "\n" + _line(["1"] * 13) + "\n")
    return folder


@pytest.mark.parametrize("range_bytes", [1 << 20, 16 << 10])
def test_rows_by_header_name(spark, landing, range_bytes):
    rows = read_provider_csv(spark, landing, range_bytes=range_bytes).collect()
    assert len(rows) == 3000
    by_npi = {r[S.NPI]: r for r in rows}
    assert by_npi[7][S.LAST_ORG_NAME] == 'Clinic "7", LLC'
    assert by_npi[8][S.LAST_ORG_NAME] == " Name 8 "
    assert by_npi[22][S.PAYMENT] is None and by_npi[23][S.PAYMENT] == 23.25
    assert by_npi[42][S.BENEFICIARIES] is None
    assert {r[S.SOURCE_KEY] for r in rows} == {"raw/big file.csv"}


@pytest.mark.parametrize("range_bytes", [1 << 20, 16 << 10])
def test_record_numbers_rejects_and_quarantine(spark, landing, range_bytes):
    records = read_landed_records(spark, landing, range_bytes=range_bytes)
    bad = sorted(tuple(r) for r in bad_fields(records).collect())
    rejected = [tuple(r) for r in rejected_files(records).collect()]
    numbers = sorted(r.record_number for r in records.where("not rejected").collect())
    assert numbers == list(range(1, 3001))
    assert rejected == [("raw/short.csv", ["Rndrng_NPI"])]
    expected = [("raw/big file.csv", i + 1, S.PAYMENT, "n/a") for i in range(0, 3000, 500)]
    expected.append(("raw/big file.csv", 43, S.BENEFICIARIES, "12.5"))
    assert bad == sorted(expected)


def test_scan_reports_rejected_files_and_bad_fields(spark, landing):
    out = run_dir(spark, "scan-test")
    assert scan_landed_files(spark, landing, out).count() == 3000
    assert [r.source_key for r in spark.read.parquet(f"{out}/rejected").collect()] == ["raw/short.csv"]
    assert spark.read.parquet(f"{out}/quarantine").count() == 7


def test_inferred_read_places_fields_by_each_files_own_header(spark):
    folder = run_dir(spark, "inferred-test").replace("file:", "")
    os.makedirs(folder)
    files = {
        "a.csv": 'npi,state,"pay, total"\n1,CA,2\n2,NA,3.5\n',
        "b.csv": "state,npi,State\nTX,3,x\n",
        "c.csv": "\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    got = read_csv_inferred(spark, folder)
    assert got.dtypes == [("State", "string"), ("npi", "bigint"), ("pay, total", "double"), ("state_2", "string")]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [
        (None, 1, 2.0, "CA"), (None, 2, 3.5, None), ("x", 3, None, "TX"),
    ]


def _written(spark, files):
    folder = run_dir(spark, "landed-cases").replace("file:", "")
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
            fh.write(text)
    return folder


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("range_bytes", [5, 211, 4096])
def test_line_ends_within_quotes_survive_wherever_a_range_begins(spark, line_end, range_bytes):
    r = random.Random(7)
    parts = ["a", ",", '"', "\n", "\r\n", "\r", " ", "é", "\n\n", '","', "word" * 5]
    rows = [[str(i), "".join(r.choice(parts) for _ in range(r.randrange(12))), *"3456789", "10", "11", "12", "13"] for i in range(8 if range_bytes == 5 else 300)]
    out = io.StringIO()
    csv.writer(out, lineterminator=line_end).writerows([HEADER, *rows[:4], [], *rows[4:]])
    # A blank line is no record, and the last line end is missing.
    text = out.getvalue().removesuffix(line_end)
    records = read_landed_records(spark, _written(spark, {"one.csv": text}), range_bytes=range_bytes)
    found = records.select("record_number", S.NPI, S.LAST_ORG_NAME).orderBy("record_number").collect()
    assert [tuple(row) for row in found] == [(i + 1, row[0], row[1]) for i, row in enumerate(rows)]


def test_readers_and_header_check_agree(spark):
    header, row = _line(HEADER), _line(map(str, range(13)))
    texts = {
        "plain.csv": f"{header}\n{row}\n",
        "quoted.csv": ",".join(f'"{h}"' for h in HEADER) + f"\r\n{row}\r\n",
        "mark.csv": f"\ufeff{header}\n{row}\n",
        "blank.csv": f"\n{header}\n{row}\n",
        "wide.csv": f"{header}," + ",".join(f"x{i}" for i in range(3000)) + f"\n{row}\n",
        "long.csv": '"' + '""x\r' * 200_000 + f'",{header}\n,{row}\n',
        "open.csv": f'{header}\n1,"never closed\n{row}',
    }
    folder = _written(spark, texts)
    listed = [(name, len(t.encode()), bytearray(t.encode())) for name, t in texts.items()]
    files = spark.createDataFrame(listed, "object_key string, size_bytes long, content binary")
    passed = {r.object_key for r in check_csv_headers(files).where("header_ok").collect()}
    assert passed == texts.keys() - {"mark.csv", "blank.csv"}
    for range_bytes in (1 << 20, 5000):
        records = read_landed_records(spark, folder, range_bytes=range_bytes).collect()
        assert {r.source_key for r in records if not r.rejected} == passed
        assert sorted(r.source_key for r in records if r.rejected) == ["blank.csv", "mark.csv"]


def test_a_wider_file_loads_as_a_stream_and_a_repeated_batch_adds_nothing(spark):
    row = _line(map(str, range(13)))
    folder = _written(spark, {"first [1].csv": f"{_line(HEADER)}\n{row}\n", "short.csv": "a,b\n1,2\n"})
    root = run_dir(spark, "ingest-cases")
    assert stream_ingest_folder(spark, folder, root).count() == 1
    extra = ",".join(f"x{i}" for i in range(50))
    with open(os.path.join(folder, "wider.csv"), "w") as fh:
        fh.write(f"{extra},{_line(HEADER)}\n{extra},{row}\n")
    assert stream_ingest_folder(spark, folder, root).count() == 2
    # As after a stop between the load of the last batch and the note that it is done.
    commits = os.path.join(root.replace("file:", ""), "checkpoint", "commits")
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(commits, name))
    assert stream_ingest_folder(spark, folder, root).count() == 2
    assert [r.source_key for r in spark.read.parquet(f"{root}/reports/*/rejected").collect()] == ["short.csv"]


def test_a_release_without_a_needed_column_is_refused(spark):
    folder = _written(spark, {"release.csv": _line(HEADER[:-1]) + "\n" + _line(map(str, range(12))) + "\n"})
    processed = run_dir(spark, "refused")
    with pytest.raises(ValueError, match=HEADER[-1]):
        load_release(spark, folder, processed)
    assert not os.path.exists(processed.replace("file:", ""))
