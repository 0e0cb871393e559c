"""Command line: run the curation job or print the fraud metrics of a curated dataset.

    python -m cardlake curate --raw data/raw --out data/curated [--format csv|parquet]
                              [--settings settings.json]
                              [--rules rules.json] [--all-rules] [--no-zscore]
                              [--compression snappy] [--quarantine data/rejected]
                              [--partition-keys category,state]
    python -m cardlake metrics --curated data/curated
    python -m cardlake stream --job curate --source data/landing --out data/curated
                              --checkpoint data/checkpoints/curate [--once]

The session's ``spark.checkpoint.dir`` must name a folder that every executor can
reach: delimited input and ``--all-rules`` write an intermediate table there.
"""

from __future__ import annotations

import argparse
import json
import logging

from cardlake.plans import metrics
from cardlake.plans.curation import run_curation, run_curation_all_rules
from cardlake.session import build_session
from cardlake.settings import JobSettings, QualityRules
from cardlake.sources.curated import scan_parquet_partitioned
from cardlake.streaming import jobs


STREAM_JOBS = {"curate", "category-totals", "hourly-windows", "dedup", "fast-flags", "restated"}


def _start_stream(spark, args):
    once = args.once
    if args.job == "curate":
        return jobs.stream_curate_exports(spark, args.source, args.out, args.checkpoint, args.format, trigger_once=once)
    if args.job == "category-totals":
        return jobs.stream_fraud_by_category(spark, args.source, args.out, args.checkpoint, args.format,
                                             trigger_once=once)
    if args.job == "hourly-windows":
        return jobs.stream_hourly_fraud_windows(spark, args.source, args.out, args.checkpoint, args.format,
                                                trigger_once=once)
    if args.format != "parquet":
        raise SystemExit(f"the {args.job} job reads Parquet only: it needs the position of each row in its file")
    if args.job == "dedup":
        return jobs.stream_dedup_trans_num(spark, args.source, args.out, args.checkpoint, trigger_once=once)
    if not args.state:
        raise SystemExit(f"--state is required for the {args.job} job")
    if args.job == "fast-flags":
        return jobs.stream_fast_transaction_flags(spark, args.source, args.state, args.out, args.checkpoint,
                                                  trigger_once=once)
    return jobs.stream_upsert_restated(spark, args.source, args.out, args.state, args.checkpoint, trigger_once=once)


def _job_settings(args) -> JobSettings:
    """The settings file, if any, with the options given on the command line in its place."""
    config = {}
    if args.settings:
        with open(args.settings, encoding="utf-8") as handle:
            config = json.load(handle)
    given = {
        "raw_data_path": args.raw, "optimized_data_path": args.out, "raw_format": args.format,
        "compression": args.compression, "partition_keys": args.partition_keys and args.partition_keys.split(","),
        "use_z_score_filter": False if args.no_zscore else None,
    }
    config |= {k: v for k, v in given.items() if v is not None}
    missing = {"raw_data_path", "optimized_data_path"} - config.keys()
    if missing:
        raise SystemExit(f"missing settings: {', '.join(sorted(missing))} (use --raw and --out, or --settings)")
    return JobSettings.from_mapping(config, quarantine_path=args.quarantine)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardlake")
    sub = parser.add_subparsers(dest="command", required=True)
    cur = sub.add_parser("curate", help="curate raw export files into partitioned Parquet")
    cur.add_argument("--settings", help="JSON file with raw_data_path, optimized_data_path, partition_keys, ...")
    cur.add_argument("--raw", help="overrides raw_data_path")
    cur.add_argument("--out", help="overrides optimized_data_path")
    cur.add_argument("--format", choices=["csv", "parquet"])
    cur.add_argument("--rules", help="JSON file with the validation rules")
    cur.add_argument("--all-rules", action="store_true", help="deduplicate and add the fraud flags")
    cur.add_argument("--no-zscore", action="store_true", help="switch the outlier filter off")
    cur.add_argument("--compression")
    cur.add_argument("--quarantine", help="also write rejected rows with their reason here")
    cur.add_argument("--partition-keys", help="comma-separated columns that partition the dataset")
    met = sub.add_parser("metrics", help="print the fraud metrics of a curated dataset")
    met.add_argument("--curated", required=True)
    stm = sub.add_parser("stream", help="run a streaming job over arriving export files")
    stm.add_argument("--job", required=True, choices=sorted(STREAM_JOBS))
    stm.add_argument("--source", required=True, help="folder where export files arrive")
    stm.add_argument("--out", required=True, help="dataset, update log or change log to write")
    stm.add_argument("--checkpoint", required=True)
    stm.add_argument("--state", help="history or candidates folder for the fast and restated jobs")
    stm.add_argument("--format", default="parquet", choices=["csv", "parquet"])
    stm.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session()
    if args.command == "curate":
        rules = QualityRules()
        if args.rules:
            with open(args.rules, encoding="utf-8") as handle:
                rules = QualityRules.from_mapping(json.load(handle))
        settings = _job_settings(args)
        run = (run_curation_all_rules if args.all_rules else run_curation)(spark, settings, rules)
        print(json.dumps({k: v for k, v in run.audits.items() if k != "type_report"}, default=str))
    elif args.command == "stream":
        query = _start_stream(spark, args)
        query.awaitTermination()
    else:
        curated = scan_parquet_partitioned(spark, args.curated)
        for title, frame in (
            ("summary", metrics.fraud_summary(curated)),
            ("by category", metrics.fraud_by_category(curated)),
            ("by period", metrics.fraud_by_period(curated)),
        ):
            print(f"== {title}")
            frame.show(100, truncate=False)


if __name__ == "__main__":
    main()
