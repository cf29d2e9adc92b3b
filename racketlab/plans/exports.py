"""Export experiment logs for users and downstream tools. Both jobs read log tables or a training run directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.functions.numeric import finite_or_null
from racketlab.operators.model_tables import MODEL_TABLES
from racketlab.operators.tuning import build_trial_documents
from racketlab.plans.comparison import read_log
from racketlab.runtime import run_concurrently, scratch_dir
from racketlab.schema import RUN_KEY
from racketlab.sources.sinks import write_partitioned_csv, write_json_lines

LABEL_COLUMNS = ("class_name", "feature")


def model_tables_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each model's importances, coefficients, grid results and class report to CSV; read back in long format."""
    output_dir = output_dir or scratch_dir(spark, "export")

    def export_table(name: str) -> DataFrame:
        spec = MODEL_TABLES[name]
        table_df = spec.lines(
            read_log(spark, data_dir, spec.source)
        ).sortWithinPartitions("model", *RUN_KEY, "line_no")
        exported_df = write_partitioned_csv(table_df, f"{output_dir}/{name}", "model")
        null_labels = {
            label: F.lit(None).cast("string")
            for label in LABEL_COLUMNS
            if label not in spec.labels
        }
        measures = {measure: finite_or_null(measure) for measure in spec.measures}
        wide_df = exported_df.withColumns(
            {"table_name": F.lit(name), **null_labels, **measures}
        )
        return wide_df.unpivot(
            [*RUN_KEY, "table_name", "line_no", *LABEL_COLUMNS],
            list(measures),
            "measure",
            "cell_value",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(export_table, name) for name in MODEL_TABLES]),
    )


def trial_log_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each search's full trial log as one nested JSON document and read it back as one row per trial."""
    path = f"{output_dir or scratch_dir(spark, 'export')}/trial_logs"
    documents = write_json_lines(
        build_trial_documents(read_log(spark, data_dir, "trials")), path, "model"
    )
    trial_fields = (
        "trial_state",
        "score",
        "params",
        "started_at",
        "completed_at",
        "duration_seconds",
    )
    return documents.select("*", F.posexplode("trials").alias("place", "trial")).select(
        *RUN_KEY,
        "trial.trial_no",
        (F.col("place") + 1).cast("bigint").alias("entry_no"),
        *(f"trial.{field}" for field in trial_fields),
        *("n_trials", "best_trial_no", "best_score", "best_params"),
    )
