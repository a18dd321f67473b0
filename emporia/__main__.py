"""Run one job from the command line:

    python -m emporia category_sales /data/shop --show 20
    python -m emporia vip_customers /data/shop --set min_avg=800 --set 'statuses=["PAGADO"]' --show 20
    python -m emporia settle_orders /data/shop --set out_dir=/data/shop-settled
    spark-submit --py-files emporia.zip emporia/__main__.py integrity_audit /data/shop --output /data/audit

The session comes from the launcher's settings (master, ``spark.checkpoint.dir`` and so on). Jobs with a
clock use the current time unless ``--set as_of=...`` gives another.
"""

from __future__ import annotations

import argparse
import inspect
import json
from datetime import datetime, timezone

from emporia.plans.catalog import JOBS
from emporia.session import build_session


def job_options(job, given: list[str]) -> dict:
    """Keyword arguments for ``job`` from ``name=value`` texts; values are JSON or else plain text."""
    known = list(inspect.signature(job).parameters)[2:]
    options = {"as_of": f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S}"} if "as_of" in known else {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in known:
            raise SystemExit(f"unknown parameter {name!r}; this job has: {', '.join(known) or 'none'}")
        try:
            options[name] = json.loads(value)
        except json.JSONDecodeError:
            options[name] = value
    return options


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="emporia", description="Run an emporia job over a tables folder.")
    parser.add_argument("job", choices=sorted(JOBS), help="job name")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for each input")
    parser.add_argument("--show", type=int, default=0, help="print the first N result rows")
    parser.add_argument("--output", help="also write the result as Parquet to this new path")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    options = job_options(JOBS[args.job], args.set)
    spark = build_session(app_name=f"emporia-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
