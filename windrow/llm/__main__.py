"""Apply a corpus operator to a directory of tables and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc

from pyspark.sql import SparkSession

from windrow.llm import queries
from windrow.sinks.tables import write_table

QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.repeated_lines,
    queries.similar_embeddings,
    queries.source_mix,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Select the cluster through spark-submit, as for any Spark application."""
    parser = ArgumentParser(prog="python -m windrow.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="name", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=getdoc(query), description=getdoc(query)
        )
        subparser.add_argument("data_dir", help="folder that holds the corpus tables")
        subparser.add_argument(
            "output_dir", help=f"folder for the table {query.__name__}"
        )
        subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"windrow {arguments.name}").getOrCreate()
    write_table(
        arguments.query(spark, arguments.data_dir), arguments.output_dir, arguments.name
    ).show()


if __name__ == "__main__":
    main()
