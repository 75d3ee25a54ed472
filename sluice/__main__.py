"""Run one job from the command line.

    python -m sluice customer_load.raw_to_processed --source /data/customers --output /out/processed
    spark-submit --master yarn -m ... (or: spark-submit sluice/__main__.py <job> --source ...)

A job is a function ``<module>.<function>`` of :mod:`sluice.plans` taking ``(spark,
source_dir)``. Without ``--output`` the row count and a few rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from sluice.session import build_session


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit("name the job as <module>.<function>, e.g. customer_load.raw_to_processed")
    fn = getattr(importlib.import_module(f"sluice.plans.{module}"), name, None)
    if fn is None or not callable(fn) or list(inspect.signature(fn).parameters)[:2] != ["spark", "source_dir"]:
        raise SystemExit(f"{job} is not a job of sluice.plans")
    return fn


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.split("\n\n")[0])
    ap.add_argument("job", help="<module>.<function> in sluice.plans")
    ap.add_argument("--source", required=True, help="folder holding <table>.parquet inputs")
    ap.add_argument("--output", help="write the result here as Parquet")
    ap.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    ap.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job tables")
    args = ap.parse_args(argv)
    fn = resolve(args.job)
    conf = {}
    if args.checkpoint_dir:
        conf["spark.checkpoint.dir"] = args.checkpoint_dir
    spark = build_session(args.master, app_name=f"sluice {args.job}", **{k.replace(".", "_"): v for k, v in conf.items()})
    df = fn(spark, args.source)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        print(df.count(), "rows")
        df.show(10, truncate=60)


if __name__ == "__main__":
    main()
