"""Run one job by name and write its result.

    spark-submit sdkpulse/cli.py user_sessions /data/tables --grain week --out /data/reports/user_sessions

The result is written as Parquet under ``--out``: reports with a
``period_start`` (or ``log_date``) column replace only the periods (days)
they hold, anything else replaces ``--out``.  Without ``--out`` the first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sdkpulse.jobs import batches, ingest, registry, reports
from sdkpulse.sources.clean_log import write_clean_log_text
from sdkpulse.sources.registry_store import write_registry_tsv
from sdkpulse.sources.reports import REPORT_FILES, write_report, write_report_text

MODULES = (ingest, registry, reports, batches)


def available_jobs() -> dict:
    """Every public job function, by name: ``job(spark, folder, ...)``."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(description="Run one sdkpulse job over a folder of input tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding the input tables as Parquet")
    parser.add_argument("--grain", choices=["day", "week", "month"])
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--day")
    parser.add_argument("--target", help="a day of the week or month to report")
    parser.add_argument("--runmode", choices=["hour", "day", "week", "month"], help="which usage reports to run")
    parser.add_argument("--today", help="the current day, for usage reports")
    parser.add_argument("--keep-months", type=int, help="months for which the registries keep a user")
    parser.add_argument("--component-keep-months", type=int, help="the same for component users in a batch")
    parser.add_argument("--store", help="folder for registries, batches and their state")
    parser.add_argument("--files", help="folder of the collectors' text files to read raw lines from")
    parser.add_argument("--out", help="where to write the result as Parquet")
    args = parser.parse_args(argv)

    fn = jobs[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in (("grain", args.grain), ("as_of", args.as_of), ("day", args.day),
                                ("store", args.store), ("target", args.target), ("keep_months", args.keep_months),
                                ("runmode", args.runmode), ("files", args.files), ("today", args.today),
                                ("component_keep_months", args.component_keep_months)) if v is not None and k in accepted}
    spark = SparkSession.builder.appName(f"sdkpulse-{args.job}").getOrCreate()
    result = fn(spark, args.folder, **kwargs)
    if args.out is None:
        result.show(20, truncate=False)
    elif result.columns == ["folder", "value"]:
        path = F.concat_ws("/", "folder", F.lit(REPORT_FILES["hour_sessions"]))
        write_report_text(spark, result.select(path.alias("path"), "value"), args.out)
    elif result.columns == ["path", "value"]:
        write_report_text(spark, result, args.out)
    elif result.columns == ["log_date", "value"]:
        write_clean_log_text(result, args.out)
    elif result.columns == ["value"]:
        write_registry_tsv(result, args.out)
    elif "period_start" in result.columns:
        write_report(result, args.out)
    elif "log_date" in result.columns:
        write_report(result, args.out, partition="log_date")
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
