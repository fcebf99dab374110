"""Label indexing and random forest classification of penguin species."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.randomness import DEFAULT_SEED
from tabwright.ml.encoders import FeatureEncoder, FeatureRoles, fit_full_encoder
from tabwright.ml.forest import fit_forest, out_of_bag_curve
from tabwright.ml.labels import LABEL_INDEX, LabelIndex
from tabwright.ml.reports import write_report
from tabwright.ml.stages import save_and_reload
from tabwright.ml.trees import prepare_rows
from tabwright.operators.metrics import accuracy
from tabwright.operators.splits import filter_by_split, assign_random_splits
from tabwright.runtime import ensure_min_partitions
from tabwright.sources.schemas import PENGUIN_MEASURES, PENGUIN_RECORDS
from tabwright.sources.tables import read_source, write_tables

KEY = ["record_id"]
FEATURES = FeatureRoles((*PENGUIN_MEASURES, "survey_year"), ("island", "sex"))


def index_species(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Index the species in order of first appearance, and write the index and indexed records."""
    records_df, label_index = _load_indexed_records(spark, source)
    table_builders = {
        "species": lambda: label_index.table,
        "records": lambda: label_index.attach(records_df, "left"),
    }
    return write_tables(spark, folder, table_builders)["species"]


def train_species_forest(
    spark: SparkSession,
    source: str,
    folder: str,
    trees: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a forest on about 70% of the rows, save it with its labels, and score both splits."""
    records_df, label_index = _load_indexed_records(spark, source)
    class_names = label_index.names()
    dataset_df = assign_random_splits(
        label_index.attach(ensure_min_partitions(records_df)),
        KEY,
        {"test": 0.3},
        "train",
        seed,
    )
    encoder, train_df = _training_rows(filter_by_split(dataset_df, "train"))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_species", labels=class_names
    )
    stages = [
        encoder,
        *fit_forest(train_df, len(class_names), trees, seed=seed),
        label_converter,
    ]

    scored_df = save_and_reload(stages, f"{folder}/model").transform(dataset_df)
    predictions_df = scored_df.select(
        *KEY, LABEL_INDEX, "split", "probabilities", "prediction"
    )
    report = write_report(predictions_df, folder, accuracy=accuracy(LABEL_INDEX))
    return report.with_metric("test", "accuracy")


def species_out_of_bag_curve(
    spark: SparkSession, source: str, trees: int = 16, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Track a forest's out-of-bag accuracy and log loss as trees are added."""
    records_df, label_index = _load_indexed_records(spark, source)
    _, train_df = _training_rows(label_index.attach(records_df))
    return out_of_bag_curve(train_df, len(label_index.names()), trees, seed=seed)


def _load_indexed_records(
    spark: SparkSession, source: str
) -> tuple[DataFrame, LabelIndex]:
    records_df = read_source(spark, source, PENGUIN_RECORDS)
    return records_df, LabelIndex.fit(records_df, "species", order="record_id")


def _training_rows(train_df: DataFrame) -> tuple[FeatureEncoder, DataFrame]:
    encoder = fit_full_encoder(train_df, FEATURES)
    return encoder, prepare_rows(encoder.transform(train_df), LABEL_INDEX, KEY)
