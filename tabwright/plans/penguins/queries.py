"""Penguin jobs over a directory of tables. Each run writes to a new shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans.penguins import species
from tabwright.sources.tables import table_path
from tabwright.storage import run_folder


def species_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the species labels in order of first appearance and return the class counts."""
    source = table_path(data_dir, "penguin_records")
    return species.index_species(spark, source, run_folder(spark, "species_index"))


def penguin_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the species random forest, and return its prediction for each penguin."""
    source = table_path(data_dir, "penguin_records")
    return species.train_species_forest(
        spark, source, run_folder(spark, "species_forest")
    )


def forest_out_of_bag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the forest's out-of-bag accuracy and log loss as trees are added."""
    return species.species_out_of_bag_curve(
        spark, table_path(data_dir, "penguin_records")
    )
