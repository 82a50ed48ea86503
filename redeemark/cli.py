"""Run any job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from redeemark.catalog import Job, jobs
from redeemark.session import build_session, single_machine_settings
from redeemark.sources.formats import CSV, PARQUET
from redeemark.sources.logs import HEADER_SETTING
from redeemark.sources.tables import publish_version

_FORMATS = {"csv": CSV, "parquet": PARQUET}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, optionally save its result, and show a preview."""
    available_jobs = jobs()
    parser = _build_parser(available_jobs)
    args = parser.parse_args(argv)
    job = available_jobs[args.job]
    try:
        kwargs = build_job_kwargs(job, args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("redeemark").setLevel(logging.INFO)
    spark = build_session(
        f"redeemark {args.job}",
        single_machine_settings(args.local) if args.local else None,
    )
    if args.header:
        spark.conf.set(HEADER_SETTING, args.header)
    try:
        result_df = job(spark, args.folder, **kwargs)
    except FileNotFoundError as error:
        parser.exit(1, f"{error}\n")
    (publish_version(result_df, args.save) if args.save else result_df).show(
        25, truncate=40
    )


def build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments for ``job``. Training uses the production settings unless ``args`` overrides them."""
    parameters = inspect.signature(job).parameters
    kwargs = _drop_none_values(
        out_dir=args.out, model_dir=args.model, file_format=_FORMATS.get(args.format)
    )
    kwargs |= _drop_none_values(
        single_file=args.single_file, stock=args.stock, day=args.day
    )
    training_overrides = _drop_none_values(
        rounds=args.rounds, learning_rate=args.learning_rate, patience=args.patience
    )
    training_overrides |= _drop_none_values(exact_training_auc=args.exact_auc)
    if "settings" in parameters:
        kwargs["settings"] = replace(
            parameters["settings"].default, **training_overrides
        )
    else:
        kwargs |= training_overrides
    if unsupported := [name for name in kwargs if name not in parameters]:
        raise ValueError(f"{job.__name__} takes no {' or '.join(unsupported)}")
    return kwargs


def _drop_none_values(**values: Any) -> dict[str, Any]:
    return {name: value for name, value in values.items() if value is not None}


def _build_parser(available_jobs: dict[str, Job]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in available_jobs.items()
    )
    parser = argparse.ArgumentParser(
        "redeemark",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job",
        choices=available_jobs,
        metavar="job",
        help="one of the jobs listed below",
    )
    parser.add_argument(
        "folder", help="the folder to read: a data folder, drop folder or stage folder"
    )
    parser.add_argument(
        "--out",
        help="where the job keeps its tables; give the same folder again to resume",
    )
    parser.add_argument(
        "--model",
        help="a training job's --out folder, or another folder with a table model_trees",
    )
    parser.add_argument(
        "--format", choices=_FORMATS, help="the file format of stage tables"
    )
    parser.add_argument(
        "--header",
        choices=["true", "false", "detect"],
        help="whether CSV logs start with a header",
    )
    parser.add_argument("--rounds", type=int, help="the number of boosting rounds")
    parser.add_argument(
        "--learning-rate", type=float, help="the weight of each new tree"
    )
    parser.add_argument(
        "--patience",
        type=int,
        help="boosting rounds without gain before training stops",
    )
    parser.add_argument(
        "--exact-auc",
        action="store_true",
        default=None,
        help="rank all training scores every round",
    )
    parser.add_argument(
        "--single-file",
        action="store_true",
        default=None,
        help="write the ranking as one CSV file",
    )
    parser.add_argument(
        "--stock",
        help="a CSV file of merchant_id, discount_rate and stock: the coupons to send",
    )
    parser.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the day on which offers are sent, like 2016-08-01",
    )
    parser.add_argument(
        "--save", help="also store the returned rows as a Parquet table here"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    return parser
