"""Command line: run the full pipeline, or one job, over an input folder.

    python -m taxlot run  --data /data/county/2023 --out /shared/taxlot/2023
    python -m taxlot job  tax_per_acre_by_tract --data /data/county/2023 --save /shared/reports/by_tract
    python -m taxlot list
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _job_names() -> list[str]:
    import taxlot.jobs as jobs

    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and list(inspect.signature(f).parameters) == ["spark", "data_dir"]
        and n != "pipeline"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="taxlot", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run every stage and write each stage's table under --out")
    run.add_argument("--data", required=True, help="folder with the raw tables")
    run.add_argument("--out", required=True, help="shared folder for the stage tables; a rerun resumes there")
    run.add_argument("--roll-shards", nargs="+", help="the assessor's CSV shards instead of the roll table")
    run.add_argument("--ledger-extract", help="the treasurer's fixed-width text file instead of the ledger table")
    run.add_argument("--parcel-dbf", help="the parcel map's .dbf attribute table instead of the attribute table")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--data", required=True)
    job.add_argument("--save", required=True, help="where to write the result")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"taxlot-{args.command}").getOrCreate()
    if args.command == "run":
        from taxlot.plans.pipeline import ParcelTaxRun

        final = ParcelTaxRun(
            spark, args.data, args.out,
            roll_shards=args.roll_shards, ledger_extract=args.ledger_extract, parcel_dbf=args.parcel_dbf,
        ).run_all()
        print(f"final table: {args.out}/final ({final.count()} rows), CSV export: {args.out}/final_csv")
    else:
        import taxlot.jobs as jobs

        getattr(jobs, args.name)(spark, args.data).write.mode("overwrite").parquet(args.save)
        print(f"{args.name}: written to {args.save}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
