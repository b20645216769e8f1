"""Reading a stored table as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from workledger.model import TABLES
from workledger.sources.tables import table_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table under its declared schema.

    A table stored as a folder streams the files in it; a table stored as a
    single file streams that file from its parent folder.
    """
    spec = TABLES[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The deduplication and aggregation state of these jobs grows with the
    data; RocksDB keeps it on local disk instead of the executor heap. A
    provider the session already names is left as it is.
    """
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)


def run_available(writer: DataStreamWriter, spark: SparkSession | None = None) -> None:
    """Process every file available now, in as many micro-batches as needed."""
    if spark is not None:
        prefer_rocksdb_state(spark)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
