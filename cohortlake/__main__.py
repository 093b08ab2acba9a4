"""Command line for the nightly job and single jobs.

    python -m cohortlake build --root /data/catalogue --target /data/published
    python -m cohortlake build --root /data/catalogue --target /data/published --max-loss 10
    python -m cohortlake build --files --root /data/incoming --release 2024-10-01 --target /data/published
    python -m cohortlake debug --root /data/catalogue --report /data/violations
    python -m cohortlake job count_by_variant --root /data/catalogue --out /data/counts

On a cluster, ship the package and submit this file:

    spark-submit --py-files cohortlake.zip cohortlake/__main__.py build --root ... --target ...

The session comes from ``spark-submit`` (or a local default), so cluster
settings such as ``spark.checkpoint.dir`` are taken from there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cohortlake import jobs
from cohortlake.plans import gate, publish


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build, validate and publish one release")
    build.add_argument("--root", required=True)
    build.add_argument("--target", required=True)
    build.add_argument("--release")
    build.add_argument("--files", action="store_true", help="the root holds one comma-separated file for each raw table")
    build.add_argument("--max-loss", type=float, help="refuse a release that lost more percent of any table's records than this")
    debug = sub.add_parser("debug", help="build and validate one release; publish nothing")
    debug.add_argument("--root", required=True)
    debug.add_argument("--report", required=True)
    debug.add_argument("--release")
    one = sub.add_parser("job", help="run one job and write its result as Parquet")
    one.add_argument("name")
    one.add_argument("--root", required=True)
    one.add_argument("--out", required=True)
    one.add_argument("--release", help="for jobs built for one release")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cohortlake-{args.command}").getOrCreate()
    if args.command == "build":
        if args.files and not args.release:
            parser.error("--files needs the name of the release")
        if args.files and args.max_loss is not None:
            parser.error("--max-loss compares releases in one folder, not single files")
        try:
            if args.files:
                jobs.csv_catalogue_build(spark, args.root, args.release, args.target, refuse="raise")
                for name, rows in publish.current_manifest(spark, args.target)["tables"].items():
                    print(f"{name}\t{rows}")
                return 0
            if args.max_loss is not None:
                result = jobs.release_guard(spark, args.root, args.release, None, args.max_loss, args.target, refuse="raise")
            else:
                result = jobs.catalogue_build(spark, args.root, args.release, args.target, refuse="raise")
        except (publish.PublishRefused, gate.ReleaseRefused) as refused:
            print(refused, file=sys.stderr)
            return 1
    elif args.command == "debug":
        result = jobs.catalogue_debug_run(spark, args.root, args.release, args.report)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name!r}")
        kwargs = {}
        if args.release is not None:
            if "release" not in inspect.signature(job).parameters:
                parser.error(f"job {args.name!r} takes no release")
            kwargs["release"] = args.release
        job(spark, args.root, **kwargs).write.parquet(args.out)
        return 0
    for row in result.collect():
        print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
