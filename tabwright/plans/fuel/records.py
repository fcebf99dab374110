"""Ingestion, cleaning and profiling of fuel economy records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scalars import one_hot_columns
from tabwright.operators.correlation import correlation_matrix
from tabwright.operators.distributions import densities, histograms
from tabwright.operators.profile import box_stats, describe
from tabwright.sources.delimited import ParsedLines, parse_space_delimited_numbers
from tabwright.sources.schemas import TEXT_LINES
from tabwright.sources.tables import read_source, write_tables

KEY = ["line_id"]
LABEL = "mpg"
FIELD_TYPES = {
    "mpg": "double",
    "cylinders": "int",
    "displacement": "double",
    "horsepower": "double",
    "weight": "double",
    "acceleration": "double",
    "model_year": "int",
    "origin": "int",
}
# The source file encodes origin as an integer, while scoring requests use the region name.
REGIONS = {1: "USA", 2: "Europe", 3: "Japan"}

MEASURES = (
    "cylinders",
    "displacement",
    "horsepower",
    "weight",
    "acceleration",
    "model_year",
)
FEATURES = (*MEASURES, *(region.lower() for region in REGIONS.values()))


def parse_records(lines_df: DataFrame) -> ParsedLines:
    return parse_space_delimited_numbers(lines_df, FIELD_TYPES)


def ingest_fuel_records(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Parse the source, writing valid rows to ``records`` and invalid lines to ``quarantine``."""
    return parse_records(read_source(spark, source, TEXT_LINES)).store(folder)


def with_region_flags(cars_df: DataFrame) -> DataFrame:
    """One-hot encode the known ``origin`` codes. Used by both training and serving."""
    region_columns = {code: region.lower() for code, region in REGIONS.items()}
    return cars_df.withColumns(one_hot_columns(F.col("origin"), region_columns))


def prepare_complete_cars(records_df: DataFrame) -> DataFrame:
    """Drop records with missing values and add the one-hot region features."""
    return with_region_flags(records_df.dropna())


def explore_fuel_records(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Profile the fuel records, write the profiling tables, and return the per-column summary."""
    records_df = ingest_fuel_records(spark, source, folder)
    columns = list(FIELD_TYPES)
    table_builders = {
        "summary": lambda: describe(records_df, columns),
        "correlations": lambda: correlation_matrix(records_df, columns),
        "box_stats": lambda: box_stats(records_df, columns),
        "mpg_histogram": lambda: histograms(records_df, [LABEL]),
        "mpg_density": lambda: densities(records_df, [LABEL]),
    }
    return write_tables(spark, folder, table_builders)["summary"]
