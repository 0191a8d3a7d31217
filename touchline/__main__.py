"""Run one job from the command line.

    python -m touchline scores.match_scorecard /data/football --output /warehouse/scorecard
    spark-submit --py-files touchline.zip touchline/__main__.py reports.player_season_table /data/football

The job is named as ``module.function`` inside ``touchline.plans``; it is
called with (spark, data_dir).  The result is written as Parquet to
``--output`` when given, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from touchline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchline", description="Run a touchline job over a data folder.")
    parser.add_argument("job", help="module.function inside touchline.plans, e.g. scores.match_scorecard")
    parser.add_argument("data_dir", help="folder holding the tables (one Parquet dataset each)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"touchline.plans.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
