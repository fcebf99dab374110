"""Logistic return-purchase models: training, batch scoring, explanation and serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.ml.explain import LinearExplainer, compute_baseline_row
from tabwright.ml.linear import LinearModel, load_model
from tabwright.ml.logistic import fit_logistic
from tabwright.operators.metrics import compare_classifiers, quality_grade, roc_auc
from tabwright.plans.purchase.visits import (
    BASIC_FEATURES,
    FEATURES,
    LABEL,
    DEFAULT_PERIODS,
    SESSION_ID,
    UNLABELLED_VISITS_SCHEMA,
    Periods,
    build_first_visit_features,
    filter_by_period,
    build_session_features,
)
from tabwright.runtime import materialize, create_local_dataframe
from tabwright.sources.requests import parse_named_instances
from tabwright.sources.schemas import WEB_SESSIONS, build_columns_ddl
from tabwright.sources.tables import read_source, write_table, write_tables
from tabwright.sources.text_files import (
    has_no_line_breaks,
    read_csv,
    write_csv,
    write_json_lines,
)
from tabwright.streaming.requests import (
    Answers,
    RequestStream,
    run_scoring_stream,
    read_request_stream,
)
from tabwright.streaming.runner import StreamOptions

ENDPOINT = "purchase"
MODEL_NAME = "purchase"
BASIC_MODEL_NAME = "purchase_basic"

_BASELINE_REPORT_SCHEMA = (
    "train_rows bigint, eval_rows bigint, intercept double, weight_bounces double, "
    "weight_time_on_site double, roc_auc double"
)
_BASELINE_VISIT_SCHEMA = f"{build_columns_ddl(FEATURES.numeric, 'double')}, {build_columns_ddl(FEATURES.categorical, 'string')}"


def train_baseline_model(
    spark: SparkSession, source: str, folder: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Train a baseline on bounces and time on site, and evaluate it on the evaluation period.

    Visits are pre-aggregated by these low-cardinality features, so fitting cost is independent of
    input size. Weights and ROC AUC are null when the relevant period lacks one of the classes.
    """
    visits = build_first_visit_features(
        read_source(spark, source, WEB_SESSIONS), periods
    )
    counts = materialize(visits.groupBy("period", LABEL, *BASIC_FEATURES.names).count())
    class_counts = {"train": {}, "eval": {}, "score": {}}
    for period, label, row_count in (
        counts.groupBy("period", LABEL).sum("count").collect()
    ):
        class_counts[period][label] = row_count
    train_rows = sum(class_counts["train"].values())
    eval_rows = sum(class_counts["eval"].values())

    weights_path = f"{folder}/weights"
    fitted_model = fit_logistic(
        filter_by_period(counts, "train"), LABEL, BASIC_FEATURES, weight="count"
    )
    fitted_model.save(spark, weights_path, BASIC_MODEL_NAME)
    model = load_model(spark, weights_path, BASIC_MODEL_NAME)

    model_stats = [None] * 4
    if len(class_counts["train"]) == 2:
        eval_df = filter_by_period(counts, "eval")
        auc = (
            roc_auc(eval_df, LABEL, model.score(eval_df.schema), weight="count")
            .first()
            .roc_auc
        )
        model_stats = [
            model.intercept,
            *(model.slopes[name] for name in BASIC_FEATURES.names),
            auc,
        ]
    report = create_local_dataframe(
        spark, [(train_rows, eval_rows, *model_stats)], _BASELINE_REPORT_SCHEMA
    )
    graded_report = report.withColumn("model_quality", quality_grade(F.col("roc_auc")))
    return write_table(graded_report, f"{folder}/evaluation")


def train_propensity_model(
    spark: SparkSession,
    source: str,
    folder: str,
    periods: Periods = DEFAULT_PERIODS,
    penalty: float = 30.0,
) -> DataFrame:
    """Train the nine-feature model and return predictions for the evaluation and scoring periods.

    Writes the model ``weights`` and ``evaluation`` metrics. For the scoring period, also writes a
    ``ranking`` of visits by descending purchase probability, ``explanations`` and ``score_quality``.
    """
    visits = materialize(
        build_session_features(read_source(spark, source, WEB_SESSIONS), periods)
    )
    weights_path = f"{folder}/weights"
    fit_logistic(filter_by_period(visits, "train"), LABEL, FEATURES, penalty).save(
        spark, weights_path, MODEL_NAME
    )

    model = load_model(spark, weights_path, MODEL_NAME)
    predictions = model.classify(visits)
    logits = {MODEL_NAME: F.col("logit")}
    eval_df = filter_by_period(predictions, "eval")
    scoring_df = filter_by_period(predictions, "score")
    outputs = {
        "evaluation": lambda: compare_classifiers(eval_df, LABEL, logits),
        "score_quality": lambda: compare_classifiers(scoring_df, LABEL, logits),
        "ranking": lambda: scoring_df.orderBy(F.desc("probability"), SESSION_ID),
        "explanations": lambda: get_top_attributions(
            visits, model, len(FEATURES.names)
        ),
    }
    write_tables(spark, folder, outputs)
    holdout_df = filter_by_period(predictions, "eval", "score")
    return holdout_df.select(SESSION_ID, "period", LABEL, "probability", "prediction")


def get_top_attributions(
    visits: DataFrame, model: LinearModel, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` features by absolute logit attribution for each scoring-period visit.

    Attributions are relative to the training mean.
    """
    explainer = LinearExplainer.fit(
        model, filter_by_period(visits, "train"), FEATURES.names
    )
    explained_df = filter_by_period(visits, "score").withColumn(
        "top", explainer.strongest(visits.schema, top_n)
    )
    return explained_df.select(
        SESSION_ID,
        model.score(visits.schema).alias("logit"),
        F.lit(explainer.baseline_score).alias("baseline_logit"),
        F.col("top.feature").alias("top_features"),
        F.col("top.attribution").alias("top_attributions"),
    )


def export_visits_to_score(
    spark: SparkSession, source: str, folder: str, periods: Periods = DEFAULT_PERIODS
) -> bool:
    """Write the inputs for :func:`predict_visit_files` and return its ``single_line`` flag.

    Writes the scoring-period visits to ``folder/visits`` as headerless, unlabelled CSV, and the
    baseline row for explanations, computed from the training visits, to ``folder/baseline``.
    """
    visits = materialize(
        build_session_features(read_source(spark, source, WEB_SESSIONS), periods)
    )
    unlabelled_df = filter_by_period(visits, "score").select(
        SESSION_ID, *FEATURES.names
    )
    write_csv(unlabelled_df, f"{folder}/visits", header=False)
    write_table(
        compute_baseline_row(filter_by_period(visits, "train"), FEATURES),
        f"{folder}/baseline",
    )
    return has_no_line_breaks(unlabelled_df)


def predict_visit_files(
    spark: SparkSession,
    weights: str,
    source: str,
    baseline: str,
    target: str,
    single_line: bool = False,
) -> DataFrame:
    """Score headerless CSV files of visits and write JSON Lines with exact Shapley values.

    Overwrites ``target/predictions``. Set ``single_line`` when no field contains a line break,
    which allows Spark to split large files.
    """
    model = load_model(spark, weights, MODEL_NAME)
    visits = read_csv(
        spark, source, UNLABELLED_VISITS_SCHEMA, header=False, single_line=single_line
    )
    baseline_df = read_source(spark, baseline, _BASELINE_VISIT_SCHEMA)
    explainer = LinearExplainer.fit(model, baseline_df, FEATURES.names)
    explained_df = model.classify(visits).select(
        *visits.columns,
        "logit",
        "probability",
        F.lit(explainer.baseline_score).alias("baseline_logit"),
        F.array(*explainer.attributions(visits.schema).values()).alias("attributions"),
    )
    return write_json_lines(explained_df, f"{target}/predictions")


def build_request_stream(
    spark: SparkSession, source: str, options: StreamOptions
) -> RequestStream:
    """Parse purchase requests into a stream of visits, accepting scalars or one-element lists."""

    def parse(requests: DataFrame) -> DataFrame:
        return parse_named_instances(
            requests, FEATURES.numeric, FEATURES.categorical, unwrap_lists=True
        )

    return read_request_stream(spark, source, ENDPOINT, parse, options)


def serve_purchase_requests(
    spark: SparkSession,
    source: str,
    weights: str,
    folder: str,
    options: StreamOptions = StreamOptions(),
) -> Answers:
    """Score the purchase request stream with a saved logistic model."""
    model = load_model(spark, weights, MODEL_NAME)
    visits = build_request_stream(spark, source, options)
    output_columns = ["logit", "probability", "prediction"]
    return run_scoring_stream(visits, model.classify, output_columns, folder, options)
