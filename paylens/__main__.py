"""Run one job from the command line and store or show its result.

    python -m paylens payment_jobs.hcp_features /data/payments --out /data/out/hcp_features
    python -m paylens score_jobs.roc_auc_by_group /data/payments --show 20

The job is ``<module>.<function>`` of ``paylens.plans``; it reads the Parquet
tables under the given folder.  ``spark.checkpoint.dir`` must name shared
storage (it is taken from the Spark configuration).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from paylens.sources.tables import write_table

MODULES = ("payment_jobs", "score_jobs", "model_jobs", "question_jobs", "refresh")


def resolve(name: str):
    module, _, func = name.partition(".")
    if module not in MODULES or not func:
        raise SystemExit(f"job must be <module>.<function> with module in {', '.join(MODULES)}")
    return getattr(importlib.import_module(f"paylens.plans.{module}"), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m paylens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> of paylens.plans, e.g. payment_jobs.hcp_features")
    parser.add_argument("base_dir", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"paylens {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.base_dir)
    if args.out:
        write_table(result, args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
