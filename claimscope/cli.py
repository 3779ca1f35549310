"""Command line: run a job over a data folder and show or save its result.

    python -m claimscope list
    python -m claimscope run top_specialties_by_cost /data/provider_costs --show 10
    python -m claimscope run curate_providers /data/provider_costs --out /data/curated --format parquet
    python -m claimscope ingest /landing /data/processed /data/ingest-state

The session comes from the usual Spark configuration (``spark-submit`` or
``SPARK_HOME`` settings); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimscope.plans import arrivals, comparisons, curation, loads, reports
from claimscope.streaming import arrivals as stream_arrivals
from claimscope.streaming import ingest, totals
from claimscope.streaming.sinks import run_to_end

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Jobs that take a session and a folder holding the workload's tables."""
    modules = [reports, comparisons, curation, loads, arrivals]
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and fn.__annotations__.get("return") == "DataFrame" and code.co_varnames[:2] == ("spark", "data_dir"):
                    found[name] = fn
    found.update(
        {
            "stream_state_totals": totals.stream_state_totals,
            "stream_validate_arrivals": stream_arrivals.stream_validate_arrivals,
            "stream_hourly_verdicts": stream_arrivals.stream_hourly_verdicts,
            "stream_ingest_validated": ingest.stream_ingest_validated,
        }
    )
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="claimscope", description="Provider cost analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    run.add_argument("--out", help="folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    ing = sub.add_parser("ingest", help="ingest a landing folder of provider CSV files into the processed table")
    ing.add_argument("landing")
    ing.add_argument("processed")
    ing.add_argument("state", help="folder for checkpoints and the reports on rejected files and unreadable values")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in available_jobs().items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return

    spark = SparkSession.builder.appName(f"claimscope-{args.command}").getOrCreate()
    if args.command == "ingest":
        run_to_end(ingest.csv_ingest_query(spark, args.landing, args.processed, f"{args.state}/reports", f"{args.state}/checkpoint"))
        return
    result = available_jobs()[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
