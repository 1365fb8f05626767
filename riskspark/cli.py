"""Run the credit-risk jobs. Paths may be on any file system that Spark can access."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskspark.models.registry import NoModelError, Policy, ModelRegistry
from riskspark.models.runs import open_registry
from riskspark.operators.exports import CsvParseOptions
from riskspark.plans import (
    features,
    ingest,
    labelling,
    profiling,
    refresh,
    review,
    scoring,
    training,
)
from riskspark.session import get_spark_session
from riskspark.sources.outputs import Output
from riskspark.streaming import ingest as ingest_stream
from riskspark.streaming import requests as request_streams
from riskspark.streaming import transactions as transaction_streams
from riskspark.streaming.runner import LandingZone


def show_model(
    spark: SparkSession, registry: ModelRegistry, policy: Policy = "latest"
) -> None:
    """Print the serving model, its features and its decision threshold."""
    registry.describe(policy).show(truncate=False, vertical=True)


def run_query(
    spark: SparkSession, query: str, data_dir: str, output_path: str
) -> Output:
    """Run a built-in query on a data directory and publish its output as ``result``."""
    try:
        query_fn = pkgutil.resolve_name(f"riskspark.queries.{query}")
    except (AttributeError, ImportError):
        query_fn = None
    if not inspect.isfunction(query_fn):
        raise ValueError(f"There is no query {query}")
    output = Output(spark, output_path)
    with output.edition(query) as edition:
        edition.replace("result", query_fn(spark, data_dir)).show(truncate=40)
    return output


JOBS: dict[str, Callable] = {
    "load": ingest.load_exports,
    "profile": profiling.write_profile,
    "features": features.prepare_features,
    "merge-deliveries": features.merge_monthly_deliveries,
    "backfill": features.backfill_rfm,
    "matrix": features.build_feature_matrix,
    "label": labelling.label_by_behaviour,
    "label-by-cluster": labelling.label_by_cluster,
    "compare-labels": labelling.compare_labels,
    "backtest-label": labelling.backtest_label,
    "train": training.train_from_transactions,
    "train-on-matrix": training.train_on_matrix,
    "validate": review.write_validation,
    "model": show_model,
    "score-requests": scoring.score_requests,
    "score-customers": scoring.score_customers,
    "score-exports": scoring.score_exports,
    "verify-requests": scoring.verify_requests,
    "replay": scoring.replay_decisions,
    "drift": review.write_drift,
    "refresh": refresh.refresh,
    "query": run_query,
    "follow-exports": ingest_stream.follow_exports,
    "follow-activity": transaction_streams.follow_activity,
    "follow-behaviour": transaction_streams.follow_behaviour,
    "follow-fraud": transaction_streams.follow_fraud,
    "follow-requests": request_streams.answer_requests,
    "follow-decisions": request_streams.follow_decisions,
    "follow-health": request_streams.follow_health,
}

# Maps each job parameter to the command-line arguments that supply it.
ARGUMENTS: dict[str, dict[str, dict]] = {
    "name": {
        "name": {"help": "names this refresh; give the same name again to resume it"}
    },
    "query": {
        "query": {
            "help": "module and function in riskspark.queries, such as profiles.profile_box"
        }
    },
    "data_dir": {"data_dir": {"help": "folder of Parquet tables"}},
    "source": {"source": {"help": "input file or folder"}},
    "exports_path": {"exports_path": {"help": "folder of delivered CSV files"}},
    "history_path": {"history_path": {"help": "earlier transactions"}},
    "workspace": {"workspace": {"help": "folder for the outputs of all refreshes"}},
    "output_path": {
        "output_path": {"help": "output folder; each run adds an edition to it"}
    },
    "store_path": {
        "store_path": {
            "help": "run store: the folder that training sessions are added to"
        }
    },
    "registry": {
        "models": {
            "help": "run store, or folder with model_runs.parquet and forest_trees.parquet"
        }
    },
    "landing": {
        "path": {"help": "folder in which files arrive"},
        "--file-format": {
            "choices": ["parquet", "json"],
            "help": "format of transaction and request files",
        },
        "--schema": {
            "help": "columns of those files as DDL, if they differ from the standard ones"
        },
        "--files-per-batch": {"type": int, "help": "most files in one micro-batch"},
        "--interval": {
            "help": "such as '1 minute'; without it the stream catches up and stops"
        },
    },
    "style": {
        "--text-ids": {
            "action": argparse.BooleanOptionalAction,
            "help": "by default, text unless all are numbers",
        },
        "--time-format": {
            "help": "Spark datetime pattern, if times are neither ISO nor yyyy/MM/dd or MM/dd/yyyy"
        },
        "--iso-only": {
            "action": "store_true",
            "help": "refuse files with any but full ISO times",
        },
    },
    "snapshot": {
        "--snapshot": {
            "help": "time from which recency is measured; by default the latest"
        }
    },
    "snapshots": {
        "--snapshots": {
            "type": date.fromisoformat,
            "nargs": "+",
            "help": "first days of months",
        }
    },
    "encoder_path": {
        "--encoder-path": {"help": "output of an earlier run whose fit to reuse"}
    },
    "quantile": {
        "--quantile": {
            "type": float,
            "help": "score quantile from which to flag; by default 0.7",
        }
    },
    "max_rows": {
        "--max-rows": {
            "type": int,
            "help": "most customers that a forest is fitted on; by default 25,000",
        }
    },
    "max_slots": {
        "--max-slots": {
            "type": int,
            "help": "most categories to encode; by default 100,000",
        }
    },
    "k": {"-k": {"type": int, "help": "number of clusters; by default 3"}},
    "policy": {
        "--policy": {
            "choices": ["latest", "best"],
            "help": "serve the latest forest, or the best ROC-AUC",
        }
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 0 on success, or 1 after reporting an input error."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("riskspark").setLevel(logging.INFO)
    spark = get_spark_session(f"riskspark {command}")
    try:
        result = JOBS[command](spark, **_build_job_parameters(spark, args))
    except (FileNotFoundError, NoModelError, ValueError) as error:
        print(f"riskspark {command}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for command, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        job_parser = subparsers.add_parser(
            command,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in inspect.signature(job).parameters:
            for name, settings in ARGUMENTS.get(parameter, {}).items():
                job_parser.add_argument(name, **settings)
    return parser


def _build_job_parameters(spark: SparkSession, args: dict) -> dict:
    """Convert parsed CLI arguments to job parameters, building the registry and config objects as needed."""
    if "models" in args:
        args["registry"] = open_registry(spark, args.pop("models"))
    for parameter, config_cls in (("landing", LandingZone), ("style", CsvParseOptions)):
        if kwargs := {
            name: args.pop(name)
            for name in inspect.signature(config_cls).parameters
            if name in args
        }:
            args[parameter] = config_cls(**kwargs)
    return args
