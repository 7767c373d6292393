"""Spark session builders for the CLI and local development.

The library itself runs on any session, and its results do not depend on these settings.
"""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Captured deliveries take a third less space than with Snappy, at the same speed.
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode with small inputs, code compilation and memory allocation dominate the run time.
LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:CICompilerCount=8",
    "-XX:MetaspaceSize=512m",
)
LOCAL_SPARK_CONF = {
    "spark.driver.extraJavaOptions": " ".join(LOCAL_JVM_OPTIONS),
    "spark.buffer.pageSize": "4m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Ball-by-ball data compresses about 50x, so small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def create_job_session() -> SparkSession:
    """Create a session that takes its master and resource settings from ``spark-submit``."""
    return (
        SparkSession.builder.appName("matchmart").config(map=SPARK_CONF).getOrCreate()
    )


def create_local_session(
    cores: int | str = "*", partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """Create a local-mode session sized for inputs of up to a few gigabytes."""
    resource_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(partitions),
    }
    builder = SparkSession.builder.appName("matchmart").master(f"local[{cores}]")
    return builder.config(
        map=SPARK_CONF | LOCAL_SPARK_CONF | resource_conf
    ).getOrCreate()
