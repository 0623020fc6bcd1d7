"""Run one job from the command line.

    python -m tallykit list
    python -m tallykit run movies_rated_above_three /data/exports --show 20
    spark-submit --py-files tallykit.zip tallykit/__main__.py run top_words_per_book /data/exports --output /shared/top_words
    python -m tallykit files --ratings u.data --marks Fisica=notas.txt --output /shared/results

A job is any public function of ``tallykit.plans`` or ``tallykit.streaming``
that takes ``(spark, data_dir)``, a folder of tables, or ``(spark, text_path)``,
raw text files.  ``--output`` writes the result as Parquet
(or CSV with ``--format csv``); otherwise the first rows are shown.

``files`` runs the analyses of ``tallykit.plans.raw_files`` over raw files, by
default all that have an input, and lists what each one wrote.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

import tallykit.plans
import tallykit.streaming
from tallykit.plans.raw_files import ANALYSES, run_on_files


def jobs() -> dict[str, Callable]:
    """Every function in the job packages whose first parameters are (spark, data_dir) or (spark, text_path)."""
    found: dict[str, Callable] = {}
    for package in (tallykit.plans, tallykit.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("_") or fn.__module__ != module.__name__:
                    continue
                params = list(inspect.signature(fn).parameters)
                if params[:2] in (["spark", "data_dir"], ["spark", "text_path"]):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="tallykit", description="Run a tallykit job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the <table>.parquet tables, or text files for a job that reads those")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    files = sub.add_parser("files", help="run analyses over raw text and CSV files")
    files.add_argument("analyses", nargs="*", help=f"of {', '.join(ANALYSES)}; default: all that have an input")
    for kind in ("ratings", "books", "catalogue"):
        files.add_argument(f"--{kind}", help="text file or folder")
    files.add_argument("--weather", help="CSV file or folder with a header")
    files.add_argument("--marks", action="append", metavar="SUBJECT=PATH", help="a subject's text file or folder; may be repeated")
    files.add_argument("--output", required=True, help="folder for the results, one folder per analysis")
    args = parser.parse_args(argv)
    if args.command == "files":
        inputs = {k: getattr(args, k) for k in ("ratings", "books", "catalogue", "weather") if getattr(args, k)}
        if args.marks:
            inputs["marks"] = dict(m.split("=", 1) for m in args.marks)
        spark = SparkSession.builder.appName("tallykit-files").getOrCreate()
        try:
            report = run_on_files(spark, inputs, args.output, args.analyses)
        except ValueError as error:
            print(error, file=sys.stderr)
            return 2
        for row in report.collect():
            print(f"{row['analysis']}\t{row['n_rows']}")
        return 0

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m tallykit list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tallykit-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
