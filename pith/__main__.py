"""Command-line entry point for the k-core job: ``python -m pith VERTICES EDGES K``."""

import argparse
import re
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from pith.errors import GraphInputError
from pith.jobs.core_job import run_core_job
from pith.sources.csv_output import start_stamp
from pith.sources.filesystem import Location

_MAX_K = 2**31 - 1


def _parse_k(text: str) -> int:
    if not (re.fullmatch(r"\+?[0-9]+", text) and 1 <= int(text) <= _MAX_K):
        raise argparse.ArgumentTypeError(
            f"must be an integer from 1 to {_MAX_K}, got {text!r}"
        )
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pith",
        description="Write the largest connected k-core of a graph given as CSV.",
    )
    parser.add_argument(
        "vertices", help="file or folder of id,name lines with a header"
    )
    parser.add_argument("edges", help="file or folder of src,dst lines with a header")
    parser.add_argument(
        "k", type=_parse_k, help="the degree that every kept vertex must have"
    )
    parser.add_argument(
        "--output",
        help="folder for the two outputs (default: home on the default file system)",
    )
    parser.add_argument(
        "--no-header",
        action="store_true",
        help="read first lines as data, as in earlier output",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="also print up to N vertices and N edges",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and print the two output paths. Return 1 if the input is invalid."""
    run_timestamp = start_stamp()
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("pith").getOrCreate()
    output_dir = args.output or Location(spark, "/").home()
    try:
        export = run_core_job(
            spark,
            args.vertices,
            args.edges,
            args.k,
            output_dir,
            run_timestamp,
            not args.no_header,
        )
    except (GraphInputError, AnalysisException) as error:
        print(f"pith: {error}", file=sys.stderr)
        return 1
    if args.show > 0:
        export.read_vertices(spark).show(args.show, truncate=False)
        export.read_edges(spark).show(args.show)
    print(export.vertices_path, export.edges_path, sep="\n")
    return 0


if __name__ == "__main__":
    sys.exit(main())
