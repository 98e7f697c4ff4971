"""Start the dump-file jobs from the command line, for ``spark-submit``.

    python -m quotelink.package quotelink.zip
    spark-submit --py-files quotelink.zip submit.py degree --input DUMPS --output FOLDER
    spark-submit --py-files quotelink.zip submit.py edges  --input DUMPS --hosts FILE --output FOLDER
    spark-submit --py-files quotelink.zip submit.py quotes --input DUMPS --hosts FILE --output FOLDER

Each takes ``--time-zone ZONE`` for the times in the dump files. Degrees do not depend on it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quotelink.plans import jobs


def arguments(args: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="quotelink", description="Reports from crawl dump files, written as text.")
    kinds = parser.add_subparsers(dest="job", required=True)
    for name, needs_hosts in (("degree", False), ("edges", True), ("quotes", True)):
        job = kinds.add_parser(name)
        job.add_argument("--input", nargs="+", required=True, help="dump files, plain or gzipped")
        job.add_argument("--output", required=True, help="a folder that does not exist yet")
        if needs_hosts:
            job.add_argument("--hosts", required=True, help="file with one listed host a line")
        job.add_argument("--time-zone", default="UTC", help="zone of the times in the dump files")
    return parser.parse_args(args)


def main(args: list[str] | None = None) -> jobs.JobResult:
    given = arguments(args)
    spark = SparkSession.builder.appName(f"quotelink-{given.job}").getOrCreate()
    if given.job == "degree":
        return jobs.node_degree_job(spark, given.input, given.output)
    job = {"edges": jobs.edge_timestamps_job, "quotes": jobs.url_quotes_job}[given.job]
    return job(spark, given.input, given.hosts, given.output, given.time_zone)


if __name__ == "__main__":
    main()
