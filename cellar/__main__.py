"""Run one job from the command line, e.g. from a scheduler.

    python -m cellar homepage_examples --data-dir /data/retail --run-date 2024-03-21 \\
        --out /exports/homepage_examples/dt=2024-03-21

The job's result is written as Parquet to ``--out`` (or counted when omitted). Jobs
that write their own outputs (stores, partitions, text) put them under ``--work-dir``
or, by default, under the session's checkpoint folder.
"""

from __future__ import annotations

import argparse
import inspect

from cellar.jobs import examples, items, messages, orders, registry, store
from cellar.session import build_session

JOB_MODULES = (examples, items, messages, orders, registry, store)


def available_jobs() -> dict:
    """Public job functions of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m cellar", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data-dir", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--run-date", help="run day, yyyy-MM-dd")
    parser.add_argument("--zone", help="zone of local days, e.g. Asia/Shanghai")
    parser.add_argument("--work-dir", help="folder for the job's own outputs")
    parser.add_argument("--out", help="write the job's result here as Parquet")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    for option, param in (("run_date", "run_date"), ("zone", "zone"), ("work_dir", "out_dir")):
        value = getattr(args, option)
        if value is not None:
            if param not in params:
                parser.error(f"{args.job} takes no --{option.replace('_', '-')}")
            kwargs[param] = value
    spark = build_session(args.master)
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
