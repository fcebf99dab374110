"""Learning curve queries over a data directory. Outputs are written to a new shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tabwright.sources.tables import table_paths
from tabwright.storage import run_folder
