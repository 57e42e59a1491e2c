"""Command line: run any job or report on a folder of source tables.

    python -m chainlens list
    python -m chainlens run vendor_risk_summary_job /data/shop --out /shared/runs/r1
    python -m chainlens run top_risk_sellers_report /data/shop --report /shared/reports/top

Jobs are the public functions of ``chainlens.plans`` and
``chainlens.streaming`` that take (spark, source_dir).  ``--out`` is passed
to jobs that write stage tables; ``--report`` writes the result as a
headered CSV report; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from chainlens.sources.stages import write_report

PACKAGES = ("chainlens.plans", "chainlens.streaming")


def jobs() -> dict[str, Callable]:
    """Every public (spark, source_dir, ...) function of the job packages."""
    found: dict[str, Callable] = {}
    for package_name in PACKAGES:
        package = importlib.import_module(package_name)
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package_name}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("_") or fn.__module__ != module.__name__:
                    continue
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "source_dir"]:
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chainlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--out", help="folder for stage tables (jobs that write stages)")
    run.add_argument("--report", help="write the result here as a headered CSV report")
    run.add_argument("--show", type=int, default=20, help="rows to print without --report")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:45s} {summary}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    fn = available[args.job]
    kwargs = {}
    if args.out and "out_dir" in inspect.signature(fn).parameters:
        kwargs["out_dir"] = args.out
    spark = SparkSession.builder.appName(f"chainlens {args.job}").getOrCreate()
    result = fn(spark, args.source_dir, **kwargs)
    if args.report:
        write_report(result, args.report)
        print(f"wrote {args.report}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
