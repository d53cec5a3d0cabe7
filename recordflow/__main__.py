"""Command line for the batch jobs.

    python -m recordflow dedup-text IN OUT [--shards N] [--latest] [--compression bzip2]
    python -m recordflow records-to-sequence-file IN OUT [--shards N]
    python -m recordflow text-to-parquet IN OUT
    python -m recordflow archives-to-parquet IN OUT
    python -m recordflow envelopes-to-json IN OUT [--plain] [--by-length]

IN is a folder of input files: text lines, compressed or not, binary envelope
files, or SequenceFile archives in folders ``run=YYYYMMDD``. OUT is replaced when
the job succeeds. Rejected rows go with their reason to the Parquet table
``--rejects``, by default ``OUT.rejects`` (``OUT/rejects`` for envelopes). A failed
job exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans import jobs
from recordflow.plans.envelopes import envelopes_to_json_job
from recordflow.sinks.files import write_parquet
from recordflow.sources.archives import find_archives, read_archives
from recordflow.sources.envelopes import read_envelope_records, read_envelope_records_by_length
from recordflow.sources.lines import read_lines


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recordflow", description="Deduplicate record files and convert their format.")
    sub = parser.add_subparsers(dest="job", required=True)
    d = sub.add_parser("dedup-text", help="one line per key (text before the first comma), as text")
    d.add_argument("input")
    d.add_argument("output")
    d.add_argument("--shards", type=int, default=1, help="output files by key hash; 0 = no dedup, no sort")
    d.add_argument("--latest", action="store_true", help="keep the greatest version instead of the last line")
    d.add_argument("--compression", default=None)
    r = sub.add_parser("records-to-sequence-file", help="valid tab-separated records, last per id, as a SequenceFile")
    r.add_argument("input")
    r.add_argument("output")
    r.add_argument("--shards", type=int, default=1)
    t = sub.add_parser("text-to-parquet", help="last line per key split into x, y, z, as Parquet")
    t.add_argument("input")
    t.add_argument("output")
    e = sub.add_parser("envelopes-to-json", help="last envelope per user key with its BSON payload as JSON")
    e.add_argument("input")
    e.add_argument("output")
    e.add_argument("--plain", action="store_true", help="bare 64-bit numbers and ISO dates")
    e.add_argument("--by-length", action="store_true", help="frame envelopes by the declared document length")
    a = sub.add_parser("archives-to-parquet", help="SequenceFile archives of several runs merged into one typed Parquet table")
    a.add_argument("input")
    a.add_argument("output")
    for rejecting in (r, t, e, a):
        rejecting.add_argument("--rejects", default=None, help="where to write rejected rows")
    args = parser.parse_args(argv)
    args.rejects = getattr(args, "rejects", None)

    spark = SparkSession.builder.appName(f"recordflow {args.job}").getOrCreate()
    try:
        rejects = run(spark, args)
        if rejects is not None:
            path = args.rejects or f"{args.output.rstrip('/')}.rejects"
            write_parquet(rejects, path, inputs=[args.input, args.output])
            print(f"{spark.read.parquet(path).count()} rejected, with reasons in {path}", file=sys.stderr)
    finally:
        spark.stop()
    return 0


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one job; return what it rejects, if it can reject anything."""
    if args.job == "dedup-text":
        return jobs.dedup_text(read_lines(spark, args.input), args.output, shards=args.shards, latest=args.latest, compression=args.compression)
    if args.job == "records-to-sequence-file":
        return jobs.records_to_sequence_file(read_lines(spark, args.input), args.output, shards=args.shards)
    if args.job == "text-to-parquet":
        return jobs.text_to_parquet(read_lines(spark, args.input), args.output)
    if args.job == "archives-to-parquet":
        archives = find_archives(spark, args.input)
        return jobs.archives_to_parquet(read_archives(spark, archives), args.output, inputs=[args.input])
    records, unframed = read_envelope_records(spark, args.input), None
    if args.by_length:
        framed = read_envelope_records_by_length(spark, args.input)
        records, unframed = framed.where("error IS NULL").drop("error"), framed.where("error IS NOT NULL")
    envelopes_to_json_job(records, args.output, "plain" if args.plain else "strict", rejected=unframed)
    return spark.read.parquet(f"{args.output}/rejects") if args.rejects else None


if __name__ == "__main__":
    sys.exit(main())
