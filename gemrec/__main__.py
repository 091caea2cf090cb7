"""Command line: run one job over a folder of input tables.

    python -m gemrec JOB DATA_DIR [--out PATH] [--show N] [--trained PATH] [--run PATH]

JOB is any function of ``gemrec.plans.jobs`` or ``gemrec.streaming.jobs``
taking (spark, data_dir), for example ``similar_products`` or
``train_recommender``. With ``--out`` the result is written as Parquet
(replacing what is there); otherwise its first rows are printed. ``--trained``
lets a serving job use the folder of an earlier training run, and ``--run``
lets a streaming job go on in the folder of an earlier run. The session
is the one ``spark-submit`` provides, or a local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from gemrec.plans import jobs
from gemrec.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m gemrec", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding catalogue.parquet, shop_orders.parquet, rec_requests.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--trained", help="folder of an earlier training run, for serving jobs")
    parser.add_argument("--run", help="folder of an earlier run to resume, for streaming jobs")
    args = parser.parse_args(argv)
    given = {"trained_dir": args.trained, "out_dir": args.run}
    options = {name: value for name, value in given.items() if value}
    unknown = set(options) - set(inspect.signature(registry[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")

    active = SparkSession.getActiveSession()
    if active is None:
        from gemrec.session import local_session

        active = local_session()
    result = registry[args.job](active, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
