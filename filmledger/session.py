"""SparkSession setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from filmledger.settings import SparkSettings

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a class loader per session, every streaming query recompiles all its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    settings: SparkSettings = SparkSettings(), options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``options`` holds additional Spark properties."""
    builder = SparkSession.builder.appName(settings.app_name)
    if settings.master:
        builder = builder.master(settings.master)
    if settings.shuffle_partitions:
        builder = builder.config(
            "spark.sql.shuffle.partitions", settings.shuffle_partitions
        )
    if settings.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", settings.checkpoint_dir)
    spark = builder.config(map={**_DEFAULT_SPARK_CONF, **(options or {})}).getOrCreate()
    spark.sparkContext.setLogLevel(settings.log_level)
    return spark
