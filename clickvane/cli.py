"""Command-line entry points for the two long-running jobs.

    python -m clickvane.cli live --brokers HOST:9092 --topic web_tracking \\
        --archive PATH --rejects PATH --counts PATH --store PATH --checkpoint PATH
    python -m clickvane.cli totals --archive PATH --store PATH [--period "10 minutes"]
        [--partials PATH]

``live`` reads the topic (or, with ``--files``, a folder of message files), archives product
views, and republishes the ``meta`` document every batch. ``totals`` recounts the whole
archive at start and then once per period, publishing ``REAL_TOTAL_COUNT``; a failed run is
logged and the next one still happens. With ``--partials``, counts per archive roll are stored there,
and a run reads only rolls that changed. Every endpoint and path is a parameter.
"""

from __future__ import annotations

import argparse
import logging
import uuid

from clickvane.plans.archive import full_genre_totals_job
from clickvane.plans.partials import refresh_totals
from clickvane.session import build_session, shared_dir
from clickvane.sources import messages
from clickvane.streaming import jobs

log = logging.getLogger("clickvane")


def _live(args) -> None:
    spark = build_session("clickvane-live")
    if args.files:
        source = messages.file_stream(spark, args.files, max_files_per_trigger=args.max_files)
    else:
        source = messages.kafka_stream(spark, args.brokers, args.topic, args.starting_offsets,
                                       args.max_offsets)
    out = jobs.LiveOutputs(archive=args.archive, rejects=args.rejects, checkpoint=args.checkpoint,
                           counts=args.counts, store=args.store)
    query = jobs.start_live_job(source, out, trigger={"processingTime": args.trigger})
    query.awaitTermination()


def _totals(args) -> None:
    spark = build_session("clickvane-totals")
    work_root = f"{shared_dir(spark)}/clickvane/totals-{uuid.uuid4().hex[:12]}"

    def publish() -> None:
        if args.partials:
            refresh_totals(spark, args.archive, args.partials, args.store)
        else:
            full_genre_totals_job(spark, args.archive, args.store, work_root)

    def refresh() -> None:
        try:
            publish()
            log.info("totals published")
        except Exception:
            log.exception("totals run failed; the previous document stays published")

    if args.once:
        publish()
        return
    jobs.start_refresh_loop(spark, refresh, args.period).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    logging.basicConfig(level=logging.INFO)
    parser = argparse.ArgumentParser(prog="clickvane")
    sub = parser.add_subparsers(dest="command", required=True)

    live = sub.add_parser("live", help="stream: archive product views, publish batch counts")
    live.add_argument("--brokers")
    live.add_argument("--topic", default="web_tracking")
    live.add_argument("--starting-offsets", default="latest")
    live.add_argument("--max-offsets", type=int, default=None)
    live.add_argument("--files", help="folder of message files to stream instead of Kafka")
    live.add_argument("--max-files", type=int, default=None)
    live.add_argument("--archive", required=True)
    live.add_argument("--rejects", required=True)
    live.add_argument("--counts", required=True)
    live.add_argument("--store", required=True)
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--trigger", default="10 seconds")
    live.set_defaults(run=_live)

    totals = sub.add_parser("totals", help="recount the archive and publish all-time totals")
    totals.add_argument("--archive", required=True)
    totals.add_argument("--store", required=True)
    totals.add_argument("--partials", help="folder for counts per roll; only changed rolls are read")
    totals.add_argument("--period", default="10 minutes")
    totals.add_argument("--once", action="store_true")
    totals.set_defaults(run=_totals)

    args = parser.parse_args(argv)
    if args.command == "live" and not (args.files or args.brokers):
        parser.error("live needs --brokers or --files")
    args.run(args)


if __name__ == "__main__":
    main()
