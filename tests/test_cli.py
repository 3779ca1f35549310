"""The command line lists the jobs and writes a job's result."""

import os

from claimscope import cli
from claimscope import schema as S
from claimscope.session import run_dir
from claimscope.sources.processed import read_partitioned
from tests.conftest import data_root


def test_list_names_every_job(capsys):
    cli.main(["list"])
    printed = capsys.readouterr().out.splitlines()
    names = {line.split(":", 1)[0] for line in printed}
    assert {"top_specialties_by_cost", "curate_providers", "validate_files", "stream_state_totals"} <= names
    assert all(": " in line for line in printed)


def test_run_writes_the_result(spark):
    out = run_dir(spark, "cli-test")
    cli.main(["run", "top_states_by_cost", os.path.join(data_root(), "sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["rndrng_prvdr_state_abrvtn", "total_provider", "avg_payment", "total_payment"]
    assert 0 < written.count() <= 10


def test_ingest_loads_a_landing_folder(spark):
    root = run_dir(spark, "cli-ingest").replace("file:", "")
    os.makedirs(f"{root}/landing")
    # A made-up provider file, and one without the needed columns.
    with open(f"{root}/landing/a.csv", "w") as fh:
        fh.write(",".join(S.CSV_HEADER_NAMES) + "\n" + ",".join(map(str, range(13))) + "\n")
    with open(f"{root}/landing/b.csv", "w") as fh:
        fh.write("x\n1\n")
    for _ in range(2):
        cli.main(["ingest", f"{root}/landing", f"{root}/processed", f"{root}/state"])
        assert read_partitioned(spark, f"{root}/processed").count() == 1
    assert spark.read.parquet(f"{root}/state/reports/*/rejected").count() == 1
