"""Command line: run a layer job, check the layers or run a report.

    python -m strata bronze  --bronze DIR [--responses LOG] [--url URL] [--as-of D]
                             [--per-page N] [--delay S] [--allow-partial]
    python -m strata silver  --bronze DIR --silver DIR --quarantine DIR
                             [--mode latest|trailing|date|all] [--as-of D] [--days N]
                             [--wide] [--clean] [--table NAME]
    python -m strata gold    --silver DIR --gold DIR [--mode all|trailing|date]
                             [--as-of D] [--days N] [--pooled] [--table NAME]
    python -m strata verify  --bronze DIR --silver DIR --gold DIR [--as-of D]
    python -m strata daily   --url URL --root DIR [--as-of D] [--days N] [--delay S]
    python -m strata report  NAME --tables DIR [--output DIR] [--rows N]

``--as-of`` defaults to today's date in ``--zone`` (America/Sao_Paulo) and
``--load-ts`` to the time of the write.  With ``--url``, bronze
fetches the date's extract from the API into the response log first.  ``daily``
fetches and lands a date, reloads the days up to it and checks the layers.  It,
``verify`` and reports of checks exit with 1 when an error-severity check fails.  With spark-submit, pass this module
as the application and the arguments after it.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from strata import runs
from strata.functions.dates import DEFAULT_ZONE, business_today
from strata.operators.quality import failed_errors
from strata.plans.bronze import IncompleteExtract, bronze_load, live_bronze_load
from strata.plans.gold import load_gold
from strata.plans.pipeline import verify_date
from strata.plans.schedule import daily_runs
from strata.plans.silver import load_silver
from strata.schemas import GOLD_SCHEMA, REPORT_SCHEMA, SILVER_SCHEMA
from strata.sources.page_files import read_page_files
from strata.sources.tables import read_table

REPORTS = sorted(
    name
    for name, fn in vars(runs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == runs.__name__
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="strata", description="Layered brewery directory pipelines on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("bronze", help="land the extracts of a response log as page files")
    b.add_argument("--responses", help="Parquet response log; with --url the fetched pages are added to it")
    b.add_argument("--url", help="fetch the extract of --as-of from this API and land it")
    b.add_argument("--as-of")
    b.add_argument("--per-page", type=int, default=50)
    b.add_argument("--delay", type=float, default=1.0, help="seconds between two requests of a task")
    b.add_argument("--bronze", required=True, help="bronze folder")
    b.add_argument("--allow-partial", action="store_true")

    s = sub.add_parser("silver", help="load bronze page files into silver")
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)
    s.add_argument("--quarantine", required=True)
    s.add_argument("--mode", default="latest", choices=["latest", "trailing", "date", "all"])
    s.add_argument("--as-of")
    s.add_argument("--days", type=int, default=1)
    s.add_argument("--wide", action="store_true")
    s.add_argument("--clean", action="store_true")
    s.add_argument("--table")

    g = sub.add_parser("gold", help="count silver rows per state and brewery type")
    g.add_argument("--silver", required=True)
    g.add_argument("--gold", required=True)
    g.add_argument("--mode", default="all", choices=["all", "trailing", "date"])
    g.add_argument("--as-of")
    g.add_argument("--days", type=int, default=1)
    g.add_argument("--pooled", action="store_true")
    g.add_argument("--table")

    v = sub.add_parser("verify", help="check one date of the bronze, silver and gold tables")
    v.add_argument("--bronze", required=True)
    v.add_argument("--silver", required=True)
    v.add_argument("--gold", required=True)
    v.add_argument("--as-of")

    d = sub.add_parser("daily", help="fetch a date, reload the days up to it and check all layers")
    d.add_argument("--url", required=True)
    d.add_argument("--root", required=True, help="folder of the bronze, silver, quarantine and gold layers")
    d.add_argument("--as-of")
    d.add_argument("--days", type=int, default=2)
    d.add_argument("--per-page", type=int, default=50)
    d.add_argument("--delay", type=float, default=1.0, help="seconds between two requests of a task")

    r = sub.add_parser("report", help="run a report or job over a folder of layer tables")
    r.add_argument("name", choices=REPORTS)
    r.add_argument("--tables", required=True)
    r.add_argument("--output", help="write the result here as Parquet instead of showing it")
    r.add_argument("--rows", type=int, default=20)

    for sp in (s, g):
        sp.add_argument("--write-mode", default="replace", choices=["replace", "append"],
                        help="replace the loaded dates' earlier rows, or keep them")
    for sp in (b, s, g, v, d, r):
        sp.add_argument("--zone", default=DEFAULT_ZONE)
        sp.add_argument("--load-ts", help="load instant, e.g. '2024-03-01 00:00:00' (UTC)")
    return p


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "bronze" and not (args.responses or args.url):
        parser.error("bronze needs --responses, --url or both")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    if args.command == "bronze":
        date = args.as_of or business_today(args.zone)
        try:
            if args.url:
                landing = live_bronze_load(
                    spark, args.url, date, args.bronze, args.allow_partial,
                    per_page=args.per_page, delay=args.delay, output=args.responses,
                )
            else:
                responses = spark.read.parquet(args.responses)
                if args.as_of:
                    responses = responses.where(F.col("processing_date") == args.as_of)
                landing = bronze_load(responses, args.bronze, args.allow_partial)
        except IncompleteExtract as exc:
            logging.error("%s", exc)
            return 2
        logging.info("landed dates: %s", ", ".join(landing.landed_dates))
        return 0
    if args.command == "silver":
        as_of = args.as_of or (business_today(args.zone) if args.mode in ("trailing", "date") else None)
        load = load_silver(
            read_page_files(spark, args.bronze), args.silver, args.quarantine, args.mode, as_of, args.days,
            args.load_ts, wide=args.wide, clean=args.clean, table_name=args.table, write_mode=args.write_mode,
        )
        logging.info("loaded dates: %s", load.dates or "all")
        return 0
    if args.command == "gold":
        silver = read_table(spark, args.silver, SILVER_SCHEMA)
        as_of = args.as_of or (business_today(args.zone) if args.mode != "all" else None)
        load_gold(silver, args.gold, args.mode, as_of, args.days, args.load_ts, args.pooled, args.table,
                  write_mode=args.write_mode)
        return 0
    if args.command == "verify":
        date = args.as_of or business_today(args.zone)
        silver = read_table(spark, args.silver, SILVER_SCHEMA)
        gold = read_table(spark, args.gold, GOLD_SCHEMA)
        report = verify_date(read_page_files(spark, args.bronze), silver, gold, date)
        failed = 0
        for row in report.collect():  # one row per check
            wrong = row.severity == "error" and not row.passed
            failed += wrong
            logging.log(logging.ERROR if wrong else logging.INFO, "%s", row)
        return 1 if failed else 0
    if args.command == "daily":
        date = args.as_of or business_today(args.zone)
        outcomes = daily_runs(
            spark, lambda _: args.url, [date], args.root, args.days, (lambda _: args.load_ts) if args.load_ts else None,
            per_page=args.per_page, delay=args.delay,
        )
        return {"loaded": 0, "failed checks": 1}.get(outcomes.first().outcome, 2)
    result = getattr(runs, args.name)(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        result = spark.read.schema(result.schema).parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    if result.columns == REPORT_SCHEMA.fieldNames():
        return 1 if failed_errors(result).count() else 0
    return 0


if __name__ == "__main__":
    sys.exit(main())
