"""Rank a graph file from the command line: ``spark-submit rankloom/__main__.py INPUT OUTPUT``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rankloom.plans.files import rank_graph_file
from rankloom.sources.lines import require_single_file, text_lines


def main(arguments: list[str] | None = None) -> None:
    """Write the ranks of the graph file INPUT to the new folder OUTPUT; any failure ends with an error."""
    parser = argparse.ArgumentParser(prog="rankloom", description="Rank the nodes of a graph file.")
    parser.add_argument("input", help="graph text file")
    parser.add_argument("output", help="result folder, which must not exist")
    parser.add_argument("--strict", action="store_true", help="fail at a malformed line instead of stopping there")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("rankloom").getOrCreate()
    require_single_file(spark, options.input)
    rank_graph_file(text_lines(spark, options.input), options.output, "error" if options.strict else "truncate")


if __name__ == "__main__":
    main()
