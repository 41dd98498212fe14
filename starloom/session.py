"""SparkSession builder with default settings tuned for starloom jobs.

The library also works with a caller-provided session. Results do not depend on the session's
time zone or ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution split joins skewed by a hot customer, product or order key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Row validation costs far more than opening a file, so even a few MB are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # A load runs the same query plans for every batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds session artifacts, and a per-session class loader slows compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows the planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
