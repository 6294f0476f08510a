"""Read and write headerless UTF-8 text files as DataFrames with a ``line`` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Limits the input bytes per micro-batch, so a backlog is processed over several batches.
BATCH_BYTES_SETTING = "spark.feedlens.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 16 << 30


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a file, or recursively from a directory, including empty lines."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that recursively discovers files in a directory."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, None) or DEFAULT_BATCH_BYTES
    # By default Spark ignores files over a week older than the newest file, which could skip late-arriving files.
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )


def stream_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream lines from the files that land under a directory, processing each file once."""
    return create_file_stream_reader(spark).text(source_dir).toDF("line")


def write_lines(lines: DataFrame, output_dir: str) -> None:
    """Write the ``line`` column to a new directory, one text file per partition."""
    lines.select("line").write.text(output_dir)
