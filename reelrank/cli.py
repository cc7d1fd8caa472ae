"""Command line: run one job over a data folder.

    python -m reelrank list
    python -m reelrank import /downloads/ratings.csv /data/ratings --columns userId,title,rating
    python -m reelrank offline_evaluation_run /data/ratings --out /data/out/report
    python -m reelrank most_rated_titles /data/ratings --show 10

Jobs are the ``*_job`` functions of the plan modules, named without the
suffix.  With ``--out`` the result is written as Parquet; otherwise the
first ``--show`` rows are printed.  ``import`` makes a data folder from
delimited rating files.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans import evaluation_jobs, history_jobs, landing_jobs, loading_jobs, model_jobs, preparation_jobs
from reelrank.plans import title_jobs, tuning_jobs
from reelrank.plans.importing import DEFAULT_COLUMNS, import_rating_files
from reelrank.storage import WORK_DIR

JOB_MODULES = [loading_jobs, preparation_jobs, landing_jobs, model_jobs, evaluation_jobs, history_jobs, title_jobs, tuning_jobs]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function taking ``(spark, data_dir)``."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelrank", description="Run a reelrank job over a data folder.")
    parser.add_argument("job", help="job name, 'list' to print the available jobs, or 'import'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs; for 'import', the rating files")
    parser.add_argument("new_dir", nargs="?", help="for 'import': the data folder to make")
    parser.add_argument("--columns", default=",".join(DEFAULT_COLUMNS), help="for 'import': user, title and rating column")
    parser.add_argument("--sep", default=",", help="for 'import': what separates the fields")
    parser.add_argument("--no-header", action="store_true", help="for 'import': the files do not name their columns")
    parser.add_argument("--multi-line", action="store_true", help="for 'import': quoted fields may hold line breaks")
    parser.add_argument("--work-dir", help="shared folder for tables that later runs take up")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; defaults to the environment's")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name, fn in jobs.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in jobs and args.job != "import":
        parser.error(f"unknown job {args.job!r}; run 'python -m reelrank list'")
    if not args.data_dir:
        parser.error("data_dir is required")
    columns = tuple(args.columns.split(","))
    if args.job == "import" and (not args.new_dir or len(columns) != 3):
        parser.error("import takes the rating files, the data folder to make and three column names")

    from reelrank.session import build_session

    spark = build_session(f"reelrank-{args.job}", master=args.master)
    if args.job == "import":
        import_rating_files(spark, args.data_dir, args.new_dir, columns, not args.no_header, args.sep, args.multi_line)
        return 0
    if args.work_dir:
        spark.conf.set(WORK_DIR, args.work_dir)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
