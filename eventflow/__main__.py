"""Command line: run a named job over a folder of tables and write its result.

    python -m eventflow list
    python -m eventflow run JOB --input DATA_DIR --output OUT [--format parquet] [--master local[8]] [--table T]
    python -m eventflow wordcount --input TEXT_FILES --output OUT
    python -m eventflow ingest --input CALL_LINES_TABLE --output OUT
    python -m eventflow stream-wordcount --input LINE_FILES --output OUT --checkpoint CKPT
    python -m eventflow lateness --input DATA_DIR --output OUT   (OUT/counts and OUT/dropped)
    python -m eventflow routes JOB --input DATA_DIR --output OUT  (one folder per route, e.g. OUT/route=fail)

``DATA_DIR`` holds one Parquet table per name (``call_logs.parquet``, ``text_lines.parquet``, ...). Jobs that
keep state or write sinks use ``spark.checkpoint.dir`` (set it to a shared folder on a cluster).
"""

from __future__ import annotations

import argparse
import json
import sys


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="eventflow")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--table", default=None, help="also save the result as this catalog table")
    routes = sub.add_parser("routes")
    routes.add_argument("job")
    for sp in (run, sub.add_parser("wordcount"), sub.add_parser("ingest"), sub.add_parser("stream-wordcount"),
               sub.add_parser("lateness"), routes):
        sp.add_argument("--input", required=True)
        sp.add_argument("--output", required=True)
        sp.add_argument("--format", default="parquet")
        sp.add_argument("--master", default=None)
        sp.add_argument("--checkpoint", default=None)
    args = p.parse_args(argv)

    if args.cmd == "list":
        from eventflow.jobs import JOBS
        width = max(map(len, JOBS))
        for name in sorted(JOBS):
            summary = " ".join((JOBS[name].__doc__ or "").strip().split("\n\n")[0].split())
            if len(summary) > 110:
                summary = summary[:107].rsplit(" ", 1)[0] + " ..."
            print(f"{name.ljust(width)}  {summary}")
        return 0

    from eventflow.session import build_session
    conf = {"spark.checkpoint.dir": args.checkpoint} if args.checkpoint and args.cmd in ("run", "routes") else {}
    spark = build_session(args.master, "eventflow-" + args.cmd, conf)
    if args.cmd in ("run", "routes"):
        from eventflow.jobs import JOBS
        if args.job not in JOBS:
            print(f"unknown job {args.job}; see `python -m eventflow list`", file=sys.stderr)
            return 2
        result = JOBS[args.job](spark, args.input)
        if args.cmd == "routes":
            from eventflow.operators.transforms import write_routes
            if "route" not in result.columns:
                print(f"{args.job} has no route column", file=sys.stderr)
                return 2
            write_routes(result, args.output, fmt=args.format)
        elif args.table:
            result.write.mode("overwrite").format(args.format).option("path", args.output).saveAsTable(args.table)
        else:
            result.write.mode("overwrite").format(args.format).save(args.output)
    elif args.cmd == "wordcount":
        from eventflow.plans.text import word_count_files
        word_count_files(spark, args.input).write.mode("overwrite").format(args.format).save(args.output)
    elif args.cmd == "ingest":
        from eventflow.plans.lines import ingest_call_lines
        counts = ingest_call_lines(spark, spark.read.parquet(args.input), f"{args.output}/calls",
                                   f"{args.output}/quarantine")
        print(json.dumps(counts))
    elif args.cmd == "lateness":
        from eventflow.plans.calls import write_lateness_outputs
        print(json.dumps(write_lateness_outputs(spark, args.input, f"{args.output}/counts", f"{args.output}/dropped")))
    elif args.cmd == "stream-wordcount":
        from eventflow.streaming.runner import await_done
        from eventflow.streaming.word_count import line_stream, start_word_count
        if not args.checkpoint:
            print("--checkpoint is required for a stream", file=sys.stderr)
            return 2
        await_done(start_word_count(line_stream(spark, args.input), args.output, args.checkpoint))
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
