import numpy as np

from tabwright.ml.stages import load_pipeline
from tabwright.plans.penguins import queries, species
from tabwright.sources.schemas import PENGUIN_RECORDS
from tabwright.sources.tables import table_path
from tests.helpers import assert_class_scores, check_test_accuracy
from tests.tables import read_table


def load_labelled_penguins(data_dir):
    records = read_table(data_dir, "penguin_records").to_pandas()
    return records.dropna(subset="species").sort_values("record_id")


def test_forest_scores_all_labelled_records_and_persists_species_labels(
    spark, data_dir, tmp_path
):
    source = table_path(data_dir, "penguin_records")
    scores = species.train_species_forest(spark, source, str(tmp_path)).toPandas()
    label_indices, species_names = load_labelled_penguins(data_dir).species.factorize()
    assert (
        scores.sort_values("record_id").label_index.tolist() == label_indices.tolist()
    )
    assert_class_scores(scores, len(species_names))
    assert check_test_accuracy(scores, "label_index") > 0.92

    unseen_df = spark.createDataFrame(
        [(1, None, "Nowhere", *[None] * 6)], PENGUIN_RECORDS
    )
    assert (
        load_pipeline(f"{tmp_path}/model")
        .transform(unseen_df)
        .first()
        .predicted_species
        in species_names
    )


def test_out_of_bag_coverage_and_log_loss_improve_with_more_trees(spark, data_dir):
    curve = (
        queries.forest_out_of_bag_curve(spark, data_dir)
        .toPandas()
        .sort_values("num_trees")
    )
    row_count = len(load_labelled_penguins(data_dir))
    assert (
        curve.num_trees.tolist() == list(range(1, len(curve) + 1)) and len(curve) >= 10
    )
    assert curve.oob_rows.is_monotonic_increasing
    expected_oob_rows = row_count * (1 - (1 - 1 / np.e) ** curve.num_trees)
    assert (curve.oob_rows - expected_oob_rows).abs().max() < 2 * np.sqrt(row_count)
    assert (
        curve.accuracy.iloc[-1] > 0.92
        and curve.log_loss.iloc[-1] < curve.log_loss.iloc[0]
    )
