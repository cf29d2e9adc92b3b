"""Command-line interface: one subcommand per job, plus ``report`` for queries over a directory of tables."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

from racketlab.functions.numeric import SEED
from racketlab.models.cohort import Cohort
from racketlab.operators.importances import default_feature_groups
from racketlab.operators.splitting import HOLDOUT_FRACTION
from racketlab.plans import (
    classifier_tuning,
    comparison,
    diagnostics,
    experiments,
    exploration,
    exports,
    full_run,
    kernel_maps,
    preparation,
    quality,
    recordings,
    result_store,
    scoring,
    searches,
    splits,
    training,
    undeclared,
)
from racketlab.plans.publishing import MODEL_TYPES
from racketlab.schema import MODELS
from racketlab.sources.sinks import write_parquet
from racketlab.sources.tables import read_with_schema
from racketlab.streaming import monitoring, swings

log = logging.getLogger(__name__)

Report = Callable[[SparkSession, str], DataFrame]
REPORT_MODULES = (
    *(preparation, undeclared, exploration, splits, recordings),
    *(searches, classifier_tuning, training, diagnostics, scoring, kernel_maps),
    *(quality, experiments, result_store, exports),
)

STREAMS = {
    "stream-preprocess": swings.preprocess_arrivals,
    "stream-profile": swings.profile_arrivals,
    "stream-score": swings.score_arrivals,
    "stream-recordings": monitoring.summarise_feed,
    "stream-metrics": monitoring.monitor_predictions,
}

# Applied only to settings that spark-submit and the cluster defaults leave unset.
SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",  # Capturing each expression's call site slows planning.
    "spark.sql.codegen.hugeMethodLimit": "8000",  # Wide tables generate longer methods, which the JVM won't JIT.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def main(arguments: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("racketlab").setLevel(logging.INFO)
    options = build_parser().parse_args(arguments)
    return options.run(options) or 0


def discover_reports() -> dict[str, Report]:
    """Return the public report functions, whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: func
        for module in REPORT_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="racketlab", description="Spark jobs for racket-swing sensor data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], doc_source: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_headline(doc_source), description=doc_source.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(name: str, func: Callable) -> ArgumentParser:
        """Add a subcommand whose positional arguments are the required path parameters of ``func``."""
        _, *parameters = inspect.signature(func).parameters.values()

        def run_job(options: Namespace) -> None:
            kwargs = {
                parameter.name: getattr(options, parameter.name, None)
                for parameter in parameters
            }
            func(
                session(),
                **{name: value for name, value in kwargs.items() if value is not None},
            )

        subparser = add_command(name, run_job, func)
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
        return subparser

    add_job("ingest", preparation.ingest_uploads)
    add_job("load-uploads", undeclared.load_uploads)
    add_job("extract", recordings.extract_features)
    add_job("preprocess", preparation.preprocess_swings)
    add_job("explore", exploration.explore_swings).add_argument(
        "--detailed", action="store_true"
    )
    split_parser = add_job("split", splits.create_split)
    split_parser.add_argument("--test-share", type=float, default=HOLDOUT_FRACTION)
    split_parser.add_argument("--seed", type=int, default=SEED)

    train_parser = add_command("train", _train, full_run.train_models)
    for path_arg in ("swings", "split", "output_dir"):
        train_parser.add_argument(path_arg)
    train_parser.add_argument(
        "models", nargs="*", help=f"any of {', '.join(MODELS)}; all by default"
    )
    train_parser.add_argument(
        "--trials",
        type=int,
        help=f"trials per search, instead of {training.FULL_TRIALS}",
    )
    train_parser.add_argument(
        "--processed",
        action="store_true",
        help="the swings are the table that preprocess wrote",
    )
    train_parser.add_argument("--experiment-id", type=int, default=1)
    train_parser.add_argument(
        "--feature-groups", help="a table of features that measure the same thing"
    )
    train_parser.add_argument("--no-comparison", dest="compare", action="store_false")

    add_job("tune", classifier_tuning.tune_stock_classifiers).add_argument(
        "--only", choices=["logistic", "tree"]
    )
    uploads_parser = add_job("train-uploads", undeclared.train_on_uploads)
    uploads_parser.add_argument(
        "--models",
        nargs="+",
        choices=undeclared.UPLOAD_MODELS,
        help="logistic by default",
    )
    uploads_parser.add_argument(
        "--trials", dest="n_trials", type=_trials_per_model, help="trials per search"
    )
    add_job("score-uploads", undeclared.score_uploads)

    add_job("score", scoring.score_swings).add_argument(
        "--processed", action="store_true"
    )
    compare_parser = add_job("compare", comparison.compare_models)
    compare_parser.add_argument("--detailed", action="store_true")
    compare_parser.add_argument(
        "--models", nargs="+", choices=MODELS, help="all by default"
    )
    add_job("refresh-results", result_store.refresh_results).add_argument(
        "--models", nargs="+", choices=MODELS
    )
    add_job("merge-results", result_store.merge_results).add_argument(
        "--batches", dest="n_batches", type=int, default=3
    )
    for name, func in STREAMS.items():
        add_job(name, func).add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    report_parser = add_command("report", _report, _report)
    report_parser.add_argument("name", choices=discover_reports(), metavar="name")
    report_parser.add_argument("data_dir")
    report_parser.add_argument(
        "--output-dir",
        help="write the whole result as Parquet, and the report's files, here",
    )
    report_parser.add_argument(
        "--trials",
        dest="n_trials",
        type=int,
        help="for searches, instead of the full number",
    )
    report_parser.add_argument(
        "--model-dir", help="for boosting_attributions, the saved model to explain"
    )
    add_command("list", _list, _list)
    return parser


def session() -> SparkSession:
    """Return the active session, or create one with ``SESSION_DEFAULTS``."""
    if active := SparkSession.getActiveSession():
        return active
    SparkContext._ensure_initialized()  # SparkConf needs a running JVM to read the spark-submit settings.
    conf = SparkConf().setIfMissing("spark.app.name", "racketlab")
    for key, value in SESSION_DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def _headline(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("``", "")


def _trials_per_model(text: str) -> dict[str, int]:
    return dict.fromkeys(training.FULL_TRIALS, int(text))


def _train(options: Namespace) -> int:
    try:
        models = full_run.resolve_models(options.models)
        spark = session()
        cohort = (Cohort.load_processed if options.processed else Cohort.load)(
            spark, options.swings, options.split
        )
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return full_run.NONE_SUCCEEDED
    n_trials = {
        model: options.trials or default
        for model, default in training.FULL_TRIALS.items()
    }
    path = options.feature_groups
    feature_groups = (
        read_with_schema(spark, "feature_groups", path)
        if path
        else default_feature_groups(spark)
    )
    training_run = training.Training(
        cohort, options.output_dir, n_trials, options.experiment_id
    )
    return full_run.train_models(
        training_run, feature_groups, models, options.compare
    ).exit_code


def _report(options: Namespace) -> None:
    """Run a report on a directory of tables and show the first rows or write the result."""
    report = discover_reports()[options.name]
    kwargs = {
        name: getattr(options, name, None)
        for name in inspect.signature(report).parameters
    }
    result = report(
        session(),
        **{name: value for name, value in kwargs.items() if value is not None},
    )
    if options.output_dir:
        write_parquet(result, f"{options.output_dir}/{options.name}")
    else:
        result.show(50, truncate=False)


def _list(_: Namespace) -> None:
    """List the available models and reports."""
    print(
        "Models:",
        *(f"  {name:30} {model_type}" for name, model_type in MODEL_TYPES.items()),
        sep="\n",
    )
    print(
        "Reports:",
        *(
            f"  {name:30} {_headline(report)}"
            for name, report in discover_reports().items()
        ),
        sep="\n",
    )
