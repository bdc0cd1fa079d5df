"""Command-line entry point: ``python -m panelspark JOB DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelspark.jobs import JOBS
from panelspark.models.scoring import (
    LITERACY_MODEL,
    score_dataset,
    train_literacy_model,
)
from panelspark.session import build_session, literal_frame
from panelspark.sources.warehouse import Warehouse


def train(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Train and save the student literacy probability model, and return its coefficients."""
    model_dir = Warehouse(spark, output_dir).model_path(LITERACY_MODEL)
    model = train_literacy_model(spark, data_dir, model_dir)
    coefficients = zip((feature.name for feature in model.features), model.coefficients)
    return literal_frame(spark, coefficients, "feature string, coefficient double")


def score(
    spark: SparkSession, data_dir: str, output_dir: str, model: str = LITERACY_MODEL
) -> DataFrame:
    """Score the table or file at DATA_DIR with a model saved in OUTPUT_DIR."""
    model_dir = Warehouse(spark, output_dir).model_path(model)
    return score_dataset(spark, model_dir, data_dir, output_dir)


def unused_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreferenced warehouse folders, which are safe to delete while no job is running."""
    return literal_frame(
        spark, zip(Warehouse(spark, data_dir).unused_locations()), "folder string"
    )


CLI_COMMANDS = JOBS | {
    command.__name__: command for command in (train, score, unused_folders)
}


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in CLI_COMMANDS.items()
    )
    parser = argparse.ArgumentParser(
        prog="panelspark",
        description="Run one job and publish what it returns as the table results/JOB.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=CLI_COMMANDS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", help="a folder of raw tables, or a prepared warehouse"
    )
    parser.add_argument(
        "output_dir", help="the warehouse that receives tables, reports and models"
    )
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job, as JSON or text, such as reuse_landed=true or cut=750",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = CLI_COMMANDS[args.job]
    job_kwargs = dict(args.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := sorted(set(job_kwargs) - set(accepted_params)):
        parser.error(f"{args.job} has no option {', '.join(unknown_params)}")
    if "output_dir" in accepted_params:
        job_kwargs["output_dir"] = args.output_dir

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(args.master)
    result_df = job(spark, args.data_dir, **job_kwargs)
    result_table = Warehouse(spark, args.output_dir).table("results", args.job)
    result_table.replace(result_df).show(args.show)


if __name__ == "__main__":
    main()
