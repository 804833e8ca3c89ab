"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files tickwise.zip --conf spark.checkpoint.dir=<shared folder> \
        tickwise/__main__.py latest_quote /data/quotes --out /data/out/latest_quote
    python -m tickwise --list

Jobs are the functions of ``tickwise.plans`` taking ``(spark, folder)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickwise.plans import analysis, catalog, dashboard, decoding, ingest, quality, reports, rolling, serving, stores, streams
from tickwise.session import configure

MODULES = (decoding, serving, catalog, dashboard, analysis, reports, quality, rolling, ingest, stores, streams)


def jobs() -> dict[str, object]:
    """Public plan functions taking (spark, folder) with defaults for any other parameter."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "folder"] and rest_defaulted:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (default: show it)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = configure(SparkSession.builder.appName(f"tickwise-{args.job}").getOrCreate())
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
