"""Purchase queries and jobs over a data directory. Jobs write to a new shared run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.ml.linear import load_model
from tabwright.operators.distributions import histograms
from tabwright.operators.metrics import compare_classifiers
from tabwright.operators.profile import box_stats
from tabwright.plans.purchase import logistic, reports, shop, visits
from tabwright.runtime import materialize
from tabwright.sources.tables import load_table, table_path, table_paths
from tabwright.storage import run_folder


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of visitors who made a purchase."""
    return shop.conversion_rate(_load_sessions(spark, data_dir))


def conversion_rate_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitor count, purchaser count and conversion rate without shuffling visitor IDs."""
    return shop.estimate_conversion_rate(_load_sessions(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue."""
    return shop.get_top_products(_load_sessions(spark, data_dir))


def return_buyer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each visitor by whether they ever purchased on a return visit."""
    return visits.build_visitor_labels(_load_sessions(spark, data_dir))


def return_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors who did and did not purchase on a return visit."""
    return visits.count_visitors_by_label(_load_sessions(spark, data_dir))


def first_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two basic features, label and period for each first visit."""
    return visits.build_first_visit_features(_load_sessions(spark, data_dir))


def longest_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest first visits with their return-purchase labels."""
    return visits.get_longest_first_visits(_load_sessions(spark, data_dir))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten first visits into the nine model features, label and period."""
    return visits.build_session_features(_load_sessions(spark, data_dir))


def session_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the date-parameterized channel report SQL for each of the three periods."""
    source = table_path(data_dir, "web_sessions")
    return reports.report_sessions(spark, source, run_folder(spark, "session_report"))


def session_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each numeric visit feature."""
    return histograms(
        materialize(session_features(spark, data_dir)), visits.FEATURES.numeric
    )


def session_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the numeric visit features."""
    return box_stats(session_features(spark, data_dir), visits.FEATURES.numeric)


def purchase_baseline_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the two-feature baseline model and evaluate it on the evaluation period."""
    source = table_path(data_dir, "web_sessions")
    return logistic.train_baseline_model(
        spark, source, run_folder(spark, "purchase_baseline")
    )


def purchase_propensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the nine-feature logistic model and score the held-out visits."""
    source = table_path(data_dir, "web_sessions")
    return logistic.train_propensity_model(
        spark, source, run_folder(spark, "purchase_propensity")
    )


def purchase_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two released purchase models on the evaluation period."""
    eval_df = materialize(
        visits.filter_by_period(session_features(spark, data_dir), "eval")
    )
    logits = {
        name: load_model(spark, table_path(data_dir, "model_weights"), name).score(
            eval_df.schema
        )
        for name in (logistic.BASIC_MODEL_NAME, logistic.MODEL_NAME)
    }
    return compare_classifiers(eval_df, visits.LABEL, logits)


def purchase_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five feature attributions for each scoring-period visit."""
    model = load_model(
        spark, table_path(data_dir, "model_weights"), logistic.MODEL_NAME
    )
    return logistic.get_top_attributions(
        materialize(session_features(spark, data_dir)), model
    )


def buyer_ranking_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scoring-period visits by return-purchase probability, with ten rows per page."""
    sources = table_paths(data_dir, "web_sessions", "model_weights")
    return reports.rank_buyers(spark, *sources, run_folder(spark, "buyer_ranking"))


def purchase_batch_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export scoring-period visits as CSV, then write predictions and attributions as JSON Lines."""
    source, weights_path = table_paths(data_dir, "web_sessions", "model_weights")
    folder = run_folder(spark, "purchase_batch")
    single_line = logistic.export_visits_to_score(spark, source, folder)
    visits_path = f"{folder}/visits"
    baseline_path = f"{folder}/baseline"
    return logistic.predict_visit_files(
        spark, weights_path, visits_path, baseline_path, folder, single_line
    )


def purchase_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the purchase request stream with the released logistic model."""
    sources = table_paths(data_dir, "scoring_requests", "model_weights")
    folder = run_folder(spark, "purchase_serving")
    return logistic.serve_purchase_requests(spark, *sources, folder).predictions


def _load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "web_sessions")
