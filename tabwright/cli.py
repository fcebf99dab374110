"""Command-line interface: ``python -m tabwright JOB --option value``.

Each job's options are generated from its function parameters. Non-string values are passed as JSON.
A JSON object overrides only the specified fields of the default, e.g. ``--spec '{"epochs": 20}'``.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from tabwright.plans.churn.jobs import (
    build_churn_tables,
    score_churn_users,
    train_churn_model,
)
from tabwright.plans.churn.monitor import monitor_churn_requests, profile_churn_requests
from tabwright.plans.churn.streams import serve_churn_requests, track_users
from tabwright.plans.cover.boosting import serve_cover_trees, train_cover_model
from tabwright.plans.cover.cells import bin_cover_features
from tabwright.plans.cover.linear import serve_cover_requests
from tabwright.plans.curves.boosting import trace_boosting
from tabwright.plans.fuel import networks as fuel_networks
from tabwright.plans.fuel.batch_scoring import score_standardized_cars
from tabwright.plans.fuel.linear import serve_fuel_requests
from tabwright.plans.fuel.records import explore_fuel_records, ingest_fuel_records
from tabwright.plans.images import photos
from tabwright.plans.penguins import species
from tabwright.plans.purchase import logistic as purchase_logistic
from tabwright.plans.purchase import networks as purchase_networks
from tabwright.plans.purchase.reports import (
    rank_buyers,
    read_buyer_ranking,
    report_sessions,
)
from tabwright.plans.requests.jobs import unpack_requests
from tabwright.plans.trials.jobs import gate_releases, normalize_histories
from tabwright.plans.tumour import boosting as tumour_boosting
from tabwright.plans.tumour.linear import serve_tumour_requests
from tabwright.plans.wholesale import boosting as wholesale_boosting
from tabwright.plans.wholesale.records import ingest_wholesale_records
from tabwright.session import build_session
from tabwright.sources.tables import run_sql
from tabwright.streaming.requests import Answers, log_request_sample

JOBS: tuple[Callable[..., Any], ...] = (
    build_churn_tables,
    train_churn_model,
    score_churn_users,
    track_users,
    serve_churn_requests,
    profile_churn_requests,
    monitor_churn_requests,
    purchase_logistic.train_baseline_model,
    purchase_logistic.train_propensity_model,
    purchase_logistic.export_visits_to_score,
    purchase_logistic.predict_visit_files,
    purchase_logistic.serve_purchase_requests,
    purchase_networks.train_purchase_network,
    purchase_networks.train_purchase_network_from_files,
    purchase_networks.search_purchase_network,
    purchase_networks.explain_purchase_network,
    purchase_networks.serve_purchase_network,
    report_sessions,
    rank_buyers,
    read_buyer_ranking,
    ingest_fuel_records,
    explore_fuel_records,
    fuel_networks.train_fuel_network,
    fuel_networks.train_max_scaled_network,
    fuel_networks.compare_fuel_models,
    fuel_networks.serve_fuel_network,
    serve_fuel_requests,
    score_standardized_cars,
    bin_cover_features,
    train_cover_model,
    serve_cover_trees,
    serve_cover_requests,
    tumour_boosting.release_tumour_model,
    tumour_boosting.train_from_paired_files,
    tumour_boosting.search_tumour_model,
    tumour_boosting.serve_tumour_trees,
    serve_tumour_requests,
    trace_boosting,
    species.index_species,
    species.train_species_forest,
    species.species_out_of_bag_curve,
    ingest_wholesale_records,
    wholesale_boosting.train_channel_model,
    wholesale_boosting.search_channel_model_at_random,
    wholesale_boosting.search_channel_model_adaptively,
    photos.write_image_requests,
    photos.train_image_classifier,
    photos.label_image_requests,
    normalize_histories,
    gate_releases,
    unpack_requests,
    log_request_sample,
    run_sql,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either write its result to Parquet or show the first rows."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    result_path = args.pop("save_result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    result = job(build_session(job.__name__), **args)
    result_df = result.predictions if isinstance(result, Answers) else result
    if isinstance(result_df, DataFrame):
        if result_path:
            result_df.write.parquet(result_path)
        else:
            result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--save-result", metavar="PATH", help="a new folder for the result"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable[..., Any]) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        is_string = get_type_hints(job)[parameter.name] in (str, str | None)
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}",
            type=str if is_string else _make_json_arg_parser(parameter.default),
            required=is_required,
            default=argparse.SUPPRESS,
            help=None if is_required else f"default: {parameter.default}",
        )


def _make_json_arg_parser(default: Any) -> Callable[[str], Any]:
    def parse_json_arg(text: str) -> Any:
        try:
            return _changed(default, json.loads(text))
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_json_arg


def _changed(default: Any, override: Any) -> Any:
    if isinstance(override, list):
        return tuple(override)
    if isinstance(override, dict) and dataclasses.is_dataclass(default):
        fields = {
            name: _changed(getattr(default, name, None), v)
            for name, v in override.items()
        }
        return dataclasses.replace(default, **fields)
    if isinstance(override, dict) and isinstance(default, Mapping):
        return {
            **default,
            **{name: _changed(default.get(name), v) for name, v in override.items()},
        }
    return override


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
