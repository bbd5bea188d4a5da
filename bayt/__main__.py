"""Command line: ``python -m bayt refresh|validate <source_dir> [--warehouse DIR] [--master URL]``.

``refresh`` rebuilds bronze, silver and gold from ``<source_dir>/listings_raw.parquet``
and prints rows per layer; ``validate`` runs the 50 checks. Both exit with
status 1 when a layer fails or the overall validation verdict fails.
"""

from __future__ import annotations

import argparse
import sys

from bayt.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bayt")
    parser.add_argument("command", choices=["refresh", "validate"])
    parser.add_argument("source_dir")
    parser.add_argument("--warehouse", help="folder for published tables (spark.sql.warehouse.dir)")
    parser.add_argument("--master", help="Spark master URL; the cluster default when omitted")
    args = parser.parse_args(argv)
    conf = {"spark.sql.warehouse.dir": args.warehouse} if args.warehouse else {}
    spark = get_session("bayt", master=args.master, conf=conf)
    if args.command == "refresh":
        from bayt.plans.pipeline_jobs import LayerFailed, run_full_refresh_job

        try:
            run_full_refresh_job(spark, args.source_dir).show(truncate=False)
        except LayerFailed as exc:
            exc.report.show(truncate=False)
            return 1
        return 0
    from bayt.plans.report_jobs import run_validation_job

    report = run_validation_job(spark, args.source_dir)
    report.show(truncate=False)
    overall = report.where("family = 'overall'").collect()
    return 0 if overall and overall[0]["passed"] else 1


if __name__ == "__main__":
    sys.exit(main())
