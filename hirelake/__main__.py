"""Command-line ingest: ``spark-submit hirelake/__main__.py`` or ``python -m hirelake``.

    python -m hirelake ingest --text DIR --json DIR --csv DIR --pdf DIR --image DIR \\
        --table OUT --checkpoint CKPT [--trigger-seconds 10] [--max-files-per-trigger 1] \\
        [--lineage] [--backfill] [--partition-by COLUMN ...]

    python -m hirelake run JOB --tables DIR --output OUT

``ingest`` runs the streaming ingest until interrupted (``--backfill``
processes what has landed and stops).  Any subset of folders may be given.
``run`` runs one job over a folder of stored tables (``<DIR>/<table>.parquet``)
and writes its result to ``OUT`` as Parquet; ``run --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from hirelake.plans import ingest


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hirelake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("ingest", help="land posting files into the Parquet posting table")
    for kind in ("text", "json", "csv", "pdf", "image"):
        run.add_argument(f"--{kind}", help=f"{kind} landing folder")
    run.add_argument("--decoder", metavar="MODULE:FUNCTION",
                     help="function from bytes to text for PDF and image files, or utf8")
    run.add_argument("--table", required=True, help="posting table folder (Parquet)")
    run.add_argument("--checkpoint", required=True, help="checkpoint folder belonging to that table")
    run.add_argument("--trigger-seconds", type=float, default=10.0,
                     help="seconds between micro-batches (default 10)")
    run.add_argument("--max-files-per-trigger", type=int, default=1,
                     help="new files each folder admits per micro-batch (default 1; 0 for no limit)")
    run.add_argument("--lineage", action="store_true", help="add source_type and source_path columns")
    run.add_argument("--backfill", action="store_true", help="process what has landed, then stop")
    run.add_argument("--partition-by", nargs="*", default=None, help="columns that lay out the table's folders")
    job = sub.add_parser("run", help="run a job over stored tables and write its result")
    job.add_argument("name", nargs="?", help="job name")
    job.add_argument("--tables", help="folder holding <table>.parquet")
    job.add_argument("--output", help="result folder (Parquet, overwritten)")
    job.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)

    if args.command == "run":
        from hirelake.plans.jobs import JOBS

        if args.list or not args.name:
            print("\n".join(sorted(JOBS)))
            return
        if args.name not in JOBS or not args.tables or not args.output:
            parser.error("run needs a known job name, --tables and --output")
        spark = SparkSession.builder.appName(f"hirelake-{args.name}").getOrCreate()
        JOBS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.output)
        return

    spark = SparkSession.builder.appName("hirelake-ingest").getOrCreate()
    folders = ingest.LandingFolders(text=args.text, json=args.json, csv=args.csv, pdf=args.pdf,
                                    image=args.image)
    decoder = args.decoder
    if decoder and ":" in decoder:
        module, _, function = decoder.partition(":")
        decoder = getattr(importlib.import_module(module), function)
    query = ingest.start_ingest(spark, folders, args.table, args.checkpoint,
                                trigger_seconds=args.trigger_seconds, available_now=args.backfill,
                                max_files_per_trigger=args.max_files_per_trigger, lineage=args.lineage,
                                partition_by=args.partition_by, pdf_decoder=decoder, image_decoder=decoder)
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()


if __name__ == "__main__":
    main()
