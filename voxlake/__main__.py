"""Run one job from the command line (for spark-submit or a shell).

    python -m voxlake review_jobs.daily_sentiment /data/landed --output /data/reports/daily
    python -m voxlake forum_jobs.collect_discussions /data/landed --show 20
    python -m voxlake run_jobs.analysis_run /data/landed --app-ids 2100001 2100002 \\
        --start 2025-01-01 --end 2025-03-31T23:59:59 --min-hours 2

The job is named as ``<module>.<function>`` of ``voxlake.plans``; it reads the
landed tables from the given folder. The result is written as Parquet to
``--output`` or shown. A job takes those of the choices below that it has as
parameters; others are refused.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from voxlake.session import build_session

MODULES = ("review_jobs", "forum_jobs", "keyword_jobs", "run_jobs")


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in MODULES or not function or function.startswith("_"):
        raise SystemExit(f"job must be <module>.<function> with module in {MODULES}")
    job = getattr(importlib.import_module(f"voxlake.plans.{module}"), function, None)
    if job is None:
        raise SystemExit(f"no job {name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="voxlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. review_jobs.daily_sentiment")
    parser.add_argument("input", help="folder holding the landed tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    choices = parser.add_argument_group("choices")
    moment = dt.datetime.fromisoformat
    for option, kind in {"--start": moment, "--end": moment, "--min-hours": float,
                         "--max-review-pages": int, "--max-listing-pages": int}.items():
        choices.add_argument(option, type=kind)
    choices.add_argument("--app-ids", nargs="+")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    chosen = {name: value for name, value in vars(args).items()
              if name not in ("job", "input", "output", "show") and value is not None}
    unknown = chosen.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        raise SystemExit(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session()
    result = job(spark, args.input, **chosen)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
