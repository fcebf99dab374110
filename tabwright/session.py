"""SparkSession builder with the library's default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods above this bytecode size, which very wide projections exceed.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SESSION_DEFAULTS = {
    **CODEGEN_METHOD_LIMIT_CONF,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tabwright",
    cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, in local mode if ``cores`` is set, else on the submitted master.

    Results do not depend on these settings, so the library also works with any other session.
    """
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
