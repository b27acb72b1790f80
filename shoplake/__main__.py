"""Command line: run the batch profile, a stream-profile trigger, or one report.

    python -m shoplake batch  --landing DIR --root DIR [--csv] [--strict] [--named-tables FORMAT]
    python -m shoplake stream --landing DIR --root DIR [--csv] [--strict] [--full-refresh]
    python -m shoplake report NAME --landing DIR [--out DIR] [--show N]

``--root`` is where tables and checkpoints live (shared storage on a
cluster); rerunning ``stream`` with the same root processes only new
arrivals, and ``--full-refresh`` rebuilds all its tables from the landed
files.  ``--strict`` refuses to publish silver if a text can't be typed;
``--named-tables`` keeps the batch tables in the catalog's databases bronze,
silver and gold.  ``report`` names are the functions of the report modules in
:mod:`shoplake.plans` that take a session and a landing folder.
"""

from __future__ import annotations

import argparse
import inspect

from shoplake.plans import baskets, customers, jobs, reports, stream_profile, typing_check
from shoplake.session import build_session
from shoplake.sources.named_tables import NamedTables
from shoplake.sources.tables import TableStore
from shoplake.streaming.pipeline import StreamPipeline, full_refresh


def report_functions() -> dict:
    out = {}
    for module in (stream_profile, reports, customers, baskets, typing_check):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == module.__name__ and [p.name for p in params[:2]] == ["spark", "location"]
                    and rest_optional and not name.startswith("_")):
                out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shoplake")
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="ingest, silver and gold of the batch profile")
    stream = sub.add_parser("stream", help="one triggered run of the stream profile")
    report = sub.add_parser("report", help="compute one report")
    for p in (batch, stream, report):
        p.add_argument("--landing", required=True, help="folder of landed feeds")
        p.add_argument("--master", default=None)
    for p in (batch, stream):
        p.add_argument("--root", required=True, help="folder for tables and checkpoints")
        p.add_argument("--csv", action="store_true", help="landing files are CSV")
        p.add_argument("--strict", action="store_true", help="publish nothing if silver typing can't read a text")
    batch.add_argument("--named-tables", metavar="FORMAT", help="keep tables by name in the catalog, in this file format")
    stream.add_argument("--full-refresh", action="store_true", help="rebuild all tables from the sources")
    report.add_argument("name", choices=sorted(report_functions()))
    report.add_argument("--out", default=None, help="write the report as Parquet here")
    report.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "batch":
        store = NamedTables(spark, args.root, args.named_tables) if args.named_tables else TableStore(spark, args.root)
        jobs.run_daily(store, args.landing, csv=args.csv, strict=args.strict)
        jobs.table_counts(store).show(50, truncate=False)
    elif args.command == "stream":
        pipeline = StreamPipeline(spark, args.root, args.landing, csv=args.csv, strict=args.strict)
        if args.full_refresh:
            full_refresh(pipeline)
        else:
            pipeline.run()
        pipeline.table_counts().show(50, truncate=False)
    else:
        df = report_functions()[args.name](spark, args.landing)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
