"""Command line: run an analysis, check the stored tables, or refresh the dashboard tables.

    python -m gleaner list
    python -m gleaner show TABLES_DIR ANALYSIS [--city CITY] [--rows N]
    python -m gleaner check TABLES_DIR
    python -m gleaner refresh TABLES_DIR TARGET_DIR
    python -m gleaner load TABLES_DIR UPLOAD_DIR [--stop] [--replace]

``show`` prints the first rows of a result (a display; the job itself runs distributed).
Run it with ``python -m gleaner`` where PySpark is installed; the session takes its
master and resources from the usual Spark configuration (``spark-defaults.conf``,
``PYSPARK_SUBMIT_ARGS``).
"""

from __future__ import annotations

import argparse
import sys

from .operators.integrity import integrity_report
from .plans.catalog import ANALYSES, chart_hint, run_analysis
from .plans.dashboard import refresh_dashboard_tables
from .plans.loading import (
    LoadStopped,
    load_declared_dataset,
    load_inferred_dataset,
    upload_paths,
)
from .sources.store import TableStore
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gleaner", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    show = sub.add_parser("show", help="run one analysis and print its first rows")
    show.add_argument("tables")
    show.add_argument("analysis", choices=[a.name for a in ANALYSES])
    show.add_argument("--city", help="city for provider_contacts")
    show.add_argument("--rows", type=int, default=20)
    check = sub.add_parser("check", help="count key, reference and length violations")
    check.add_argument("tables")
    refresh = sub.add_parser("refresh", help="write every analysis as a table")
    refresh.add_argument("tables")
    refresh.add_argument("target")
    load = sub.add_parser("load", help="load the upload files of a folder into the tables")
    load.add_argument("tables")
    load.add_argument("uploads", help="folder with providers_data.csv, receivers_data.csv, ...")
    load.add_argument("--stop", action="store_true", help="stop at the first failing file")
    load.add_argument("--replace", action="store_true",
                      help="replace the tables with the files as read, types inferred, unchecked")
    args = parser.parse_args(argv)

    if args.command == "list":
        for a in ANALYSES:
            print(f"{a.position:>2}  {a.name:<32} {a.title}" + (f"  [{a.chart}]" if a.chart else ""))
        return 0
    spark = build_session()
    if args.command == "show":
        params = {"city": args.city} if args.city and args.analysis == "provider_contacts" else {}
        df = run_analysis(spark, args.tables, args.analysis, **params)
        print(f"chart: {chart_hint(df) or 'table'}")
        df.show(args.rows, truncate=False)
    elif args.command == "check":
        integrity_report(spark, args.tables).orderBy("Table", "Column", "Rule").show(25, truncate=False)
    elif args.command == "refresh":
        refresh_dashboard_tables(spark, args.tables, args.target).orderBy("Position").show(truncate=False)
    elif args.command == "load":
        files = upload_paths(args.uploads)
        store = TableStore(spark, args.tables)
        try:
            if args.replace:
                report = load_inferred_dataset(spark, store, files)
            else:
                report = load_declared_dataset(
                    spark, store, files, on_error="stop" if args.stop else "continue")
        except LoadStopped as stopped:
            stopped.report.show(truncate=False)
            print(f"stopped: {stopped}", file=sys.stderr)
            return 1
        report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
