"""Run one job from the command line.

    python -m strata plans.medallion.medallion_refresh /data/feeds --show 20
    spark-submit strata/__main__.py plans.sales_feed.sales_by_franchise /data/feeds --output /data/out/by_franchise

The job is named by its module path under ``strata`` and its function; it is
called with the session and the folder holding the feeds. The result is shown,
written as Parquet (``--output``), or just run to completion.
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from strata.session import build_session


def resolve(job: str):
    """The function ``strata.<module>.<name>`` named by ``job`` (``<module>.<name>``)."""
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"name a job as <module>.<function>, e.g. plans.medallion.medallion_refresh; got {job!r}")
    module = importlib.import_module(f"strata.{module_name}")
    try:
        return getattr(module, function_name)
    except AttributeError:
        raise SystemExit(f"strata.{module_name} has no job {function_name!r}") from None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description="Run one strata job.")
    parser.add_argument("job", help="module path and function under strata, e.g. plans.medallion.medallion_refresh")
    parser.add_argument("source_dir", help="folder holding the feeds as <feed>.parquet")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows of the result")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
