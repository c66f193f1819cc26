"""Run clickhaven from the command line.

    python -m clickhaven run JOB TABLES_DIR [--out PATH] [--show N]
    python -m clickhaven live TOPIC VIEW_DIR CHECKPOINT_DIR [--format F] [--option K=V ...]
    python -m clickhaven ingest TOPIC RAW_DIR REJECTS_DIR CHECKPOINT_DIR [--format F] [--option K=V ...]
    python -m clickhaven refresh RAW_DIR VIEWS_DIR [--since TIME]
    python -m clickhaven produce TABLES_DIR TOPIC CHECKPOINT_DIR [--rate N] [--seed S] [--format F] [--option K=V ...]

``run`` executes one batch job and writes its result as Parquet to PATH (or
prints its first N rows). ``live`` keeps the live hourly view updated every
500 ms; ``ingest`` appends the topic to the raw table and quarantine every
second. Both run until stopped (or, with ``--once``, until what is
available is processed) and resume from their checkpoint. TOPIC is a
Kafka topic (``--format kafka`` with ``--option kafka.bootstrap.servers=...``),
a folder of JSON-lines files (``text``) or a captured Parquet log
(``parquet``). ``live --watermark "2 hours"`` drops later events to bound its
state, and ``ingest --zone`` names the zone of the stored calendar parts.
``refresh`` brings the stored batch views up to date with the raw table:
all of them, or only the keys with events ingested since TIME (ISO 8601,
UTC unless it names an offset). ``produce`` publishes generated events (regions and
departments from TABLES_DIR) at N per second until stopped. The session
comes from the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from clickhaven import jobs
from clickhaven.plans import refresh
from clickhaven.sources import topic
from clickhaven.sources.tables import read_departments, read_locations, read_raw
from clickhaven.streaming import ingest as stream_ingest
from clickhaven.streaming import live_view, producer


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def _instant(text: str) -> dt.datetime:
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m clickhaven", description="Shop clickstream jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")

    for name, extra in (("live", ["view_dir"]), ("ingest", ["raw_dir", "rejects_dir"])):
        p = sub.add_parser(name, help=f"keep the {name} stream running")
        p.add_argument("topic")
        for arg in extra:
            p.add_argument(arg)
        p.add_argument("checkpoint_dir")
        p.add_argument("--format", default="kafka", choices=["kafka", "text", "parquet"])
        p.add_argument("--option", action="append", default=[], help="source option KEY=VALUE")
        p.add_argument("--once", action="store_true", help="process what is available, then stop")
        if name == "live":
            p.add_argument("--watermark", help="drop events later than this, for example '2 hours'")
        else:
            p.add_argument("--zone", default="UTC", help="time zone of the stored calendar parts")

    views = sub.add_parser("refresh", help="bring the stored batch views up to date")
    views.add_argument("raw_dir")
    views.add_argument("views_dir")
    views.add_argument("--since", type=_instant, help="only keys with events ingested since then")

    produce = sub.add_parser("produce", help="publish generated events until stopped")
    produce.add_argument("tables_dir")
    produce.add_argument("topic")
    produce.add_argument("checkpoint_dir")
    produce.add_argument("--rate", type=int, default=producer.DEFAULT_ROWS_PER_SECOND, help="events per second")
    produce.add_argument("--seed", type=int, default=0)
    produce.add_argument("--format", default="kafka", choices=["kafka", "text"])
    produce.add_argument("--option", action="append", default=[], help="sink option KEY=VALUE")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"clickhaven-{args.command}").getOrCreate()
    if args.command == "run":
        result = getattr(jobs, args.job)(spark, args.tables_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return
    if args.command == "refresh":
        raw = read_raw(spark, args.raw_dir)
        if args.since:
            refresh.refresh_since(spark, raw, args.views_dir, args.since)
        else:
            refresh.refresh_views(spark, raw, args.views_dir)
        return
    if args.command == "produce":
        producer.start_producer(
            spark,
            read_locations(spark, args.tables_dir),
            read_departments(spark, args.tables_dir),
            args.topic,
            args.checkpoint_dir,
            fmt=args.format,
            rows_per_second=args.rate,
            seed=args.seed,
            options=_options(args.option),
        ).awaitTermination()
        return
    deliveries = topic.read_topic_stream(spark, args.topic, args.format, options=_options(args.option))
    trigger = {"availableNow": True} if args.once else None
    if args.command == "live":
        live_view.start_live_hour_view(deliveries, args.view_dir, args.checkpoint_dir, trigger, args.watermark).awaitTermination()
        return
    stream_ingest.start_stream_ingest(
        deliveries, args.raw_dir, args.rejects_dir, args.checkpoint_dir, args.zone, trigger=trigger
    ).awaitTermination()


if __name__ == "__main__":
    main()
