"""Command line: run one job over a folder of source tables.

    python -m emporia top_cities /data/marketplace
    python -m emporia refresh_warehouse /data/marketplace
    python -m emporia revenue_by_category /data/marketplace --output /data/reports/by_category

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to a path that must not exist yet.
"""

from __future__ import annotations

import argparse

from emporia.plans import jobs, warehouse_jobs
from emporia.session import build_session
from emporia.streaming import feeds


def _find(name: str):
    for module in (jobs, warehouse_jobs, feeds):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m emporia")
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args()
    spark = build_session(master=args.master)
    result = _find(args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
