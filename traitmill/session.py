"""SparkSession defaults for standalone runs. The jobs also work with any other session."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Checkpoints only hold intermediate results, so they can be deleted once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs plan many short stages. These settings avoid the overhead of Python call site capture,
    # a per-session class loader and recompiling the same generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM's case mappings are sufficient, and loading ICU's takes over a second per process.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the default settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS)
