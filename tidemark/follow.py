"""Keep a mirror in step with bucket notifications until stopped.

Usage (with ``spark-submit`` or plain ``python``)::

    python -m tidemark.follow /landing/notifications /shared/jobs/products --table shop.products --start-from /data/products

With ``--broker`` they come straight from a message broker, through any streaming source whose
records have a ``value`` field, such as ``kafka``::

    python -m tidemark.follow --broker kafka --option subscribe=staged-files --option kafka.bootstrap.servers=host:9092 /shared/jobs/products

``--stop`` asks the job that runs on a work folder to end after its current batch. Started again
with the same folder, it goes on where it stopped.
"""

from __future__ import annotations

import argparse

from tidemark.schemas import TARGET_COLUMNS
from tidemark.session import build_session
from tidemark.sources.notifications import from_broker, notification_stream
from tidemark.streaming.mirrors import follow_notifications, request_stop, run_until_stopped, stop_request


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark.follow", description=__doc__.split("\n")[0])
    parser.add_argument("notifications", nargs="?", help="folder in which notifications land as Parquet files")
    parser.add_argument("work_dir", help="shared folder for the mirror, its checkpoint, rejected lines and reports")
    parser.add_argument("--table", help="catalog name under which SQL users read the mirror, as namespace.name")
    parser.add_argument("--start-from", help="Parquet table that a new mirror starts from (default: empty)")
    parser.add_argument("--every", default="1 minute", help="how often to look for new notifications (default: %(default)s)")
    parser.add_argument("--broker", metavar="FORMAT", help="read notifications from this streaming source instead of a folder")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="an option of the broker's source")
    parser.add_argument("--stop", action="store_true", help="ask the running job to stop, and do nothing else")
    parser.add_argument("--once", action="store_true", help="process the notifications at hand, then stop")
    args = parser.parse_args(argv)
    spark = build_session("tidemark follow")
    if args.stop:
        return request_stop(spark, args.work_dir)
    if args.broker:
        records = spark.readStream.format(args.broker).options(**dict(o.split("=", 1) for o in args.option)).load()
        deliveries = from_broker(records)
    elif args.notifications:
        deliveries = notification_stream(spark, args.notifications)
    else:
        parser.error("name a folder of notifications or a broker")
    earlier = stop_request(spark, args.work_dir)
    target = spark.read.parquet(args.start_from).select(*TARGET_COLUMNS) if args.start_from else None
    _, query = follow_notifications(
        deliveries, args.work_dir, target, args.table, available_now=args.once, every=args.every
    )
    run_until_stopped(spark, query, args.work_dir, earlier)


if __name__ == "__main__":
    main()
