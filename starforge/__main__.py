"""Command line: run one job over a folder of source tables.

    python -m starforge JOB SOURCE_DIR [--warehouse DIR] [--master local[8]] [--show N]

The job's result is printed (``--show`` rows) or, with ``--output``, written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from starforge import jobs
from starforge.session import WAREHOUSE_CONF, build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("source_dir", help="folder holding sales_landing.parquet and friends")
    parser.add_argument("--warehouse", help="folder for stored tables (shared storage)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output", help="write the result here as Parquet instead")
    args = parser.parse_args(argv)

    extra = {WAREHOUSE_CONF: args.warehouse} if args.warehouse else {}
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions,
                          extra_conf=extra)
    result = available_jobs()[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
