"""Run a file-based job or a built-in query and print the first rows of the result."""

from __future__ import annotations

import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Mapping, Sequence
from inspect import getdoc, signature
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from windrow.jobs.export import export_examples_from_files
from windrow.jobs.score import evaluate_files, score_files
from windrow.jobs.train import train_from_files, train_or_resume
from windrow.jobs.validate import validate_files
from windrow.plans.catalog import discover_queries
from windrow.settings import LOOKUP_MODES, JobSettings
from windrow.sinks.models import RECIPE, load_model_with_notes
from windrow.sinks.tables import PARQUET, get_vector_parquet_format, write_table

RESULTS = "results"
JOBS = {
    "validate": "list every faulty input line; the exit status is 1 if there is one",
    "examples": "store the position-aware training examples",
    "train": "train a network, and write its metrics file and model",
    "score": "store a saved model's prediction for every example",
    "evaluate": "report a saved model's loss and class metrics for each shard",
}


def build_parser() -> ArgumentParser:
    """Build the parser with one subcommand per job and one per query, nested under ``query``."""
    parser = ArgumentParser(prog="windrow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, help_text in JOBS.items():
        _add_job_arguments(
            subparsers.add_parser(name, help=help_text, description=help_text), name
        )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query_subparsers = query_parser.add_subparsers(
        dest="query", metavar="name", required=True
    )
    for name, query in discover_queries().items():
        subparser = query_subparsers.add_parser(
            name, help=getdoc(query), description=getdoc(query)
        )
        subparser.add_argument("data_dir", help="folder that holds the standard tables")
        subparser.add_argument(
            "output_dir", help=f"folder for {RESULTS}/{name} and any other output"
        )
    return parser


def _add_job_arguments(parser: ArgumentParser, job_name: str) -> None:
    parser.add_argument("input_dir", help="folder that holds tokens/ and embeddings/")
    if job_name in ("score", "evaluate"):
        parser.add_argument("model_dir", help="folder of a saved model")
    parser.add_argument(
        "output_dir", help="folder for the results; earlier ones are replaced"
    )
    if job_name != "validate":
        parser.add_argument(
            "--settings", type=Path, help="TOML file with fields of JobSettings"
        )
        parser.add_argument(
            "--lookup", choices=LOOKUP_MODES, help="what a vector's id stands for"
        )
        parser.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )
    if job_name == "train":
        group = parser.add_mutually_exclusive_group()
        group.add_argument(
            "--from-model", dest="model_dir", help="train this saved model further"
        )
        group.add_argument(
            "--resume",
            action="store_true",
            help="save each epoch, and go on from saved ones",
        )


def read_settings(
    arguments: Namespace, model_settings: Mapping[str, Any] | None = None
) -> JobSettings:
    """Merge settings in increasing precedence: defaults, saved model, settings file, CLI flags."""
    file_settings = (
        tomllib.loads(arguments.settings.read_text("utf-8"))
        if arguments.settings
        else {}
    )
    flags = {
        name: value
        for name in ("lookup", "strict")
        if (value := getattr(arguments, name))
    }
    return JobSettings.from_mapping(model_settings or {}, file_settings, flags)


def _run_job(spark: SparkSession, arguments: Namespace) -> DataFrame:
    job_name = arguments.command
    input_dir = arguments.input_dir
    output_dir = arguments.output_dir
    if job_name == "validate":
        return validate_files(spark, input_dir, output_dir)
    model_dir = getattr(arguments, "model_dir", None)
    metadata = load_model_with_notes(spark, model_dir)[1] if model_dir else {}
    settings = read_settings(arguments, metadata.get(RECIPE))
    if job_name == "examples":
        return export_examples_from_files(spark, input_dir, output_dir, settings)
    if job_name == "train" and arguments.resume:
        return train_or_resume(spark, input_dir, output_dir, settings)
    if job_name == "train":
        return train_from_files(spark, input_dir, output_dir, settings, model_dir)
    apply_model = score_files if job_name == "score" else evaluate_files
    return apply_model(spark, input_dir, model_dir, output_dir, settings)


def _run_query(spark: SparkSession, arguments: Namespace) -> DataFrame:
    query = discover_queries()[arguments.query]
    accepts_output_dir = "output_dir" in signature(query).parameters
    options = {"output_dir": arguments.output_dir} if accepts_output_dir else {}
    result = query(spark, arguments.data_dir, **options)
    has_vectors = "array<double>" in dict(result.dtypes).values()
    file_format = get_vector_parquet_format(spark) if has_vectors else PARQUET
    return write_table(
        result, f"{arguments.output_dir}/{RESULTS}", arguments.query, file_format
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Select the cluster through spark-submit, as for any Spark application."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("windrow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"windrow {arguments.command}").getOrCreate()
    run = _run_query if arguments.command == "query" else _run_job
    result = run(spark, arguments)
    result.show()
    return int(arguments.command == "validate" and not result.isEmpty())
