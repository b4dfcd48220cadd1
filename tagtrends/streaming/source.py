"""Opening the message topic or archive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrends.session import configure
from tagtrends.sources.tables import MESSAGES_SCHEMA, read_messages

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def message_stream(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The messages at ``path`` as a stream with the declared message schema.

    ``path`` may be a folder of files (new files are picked up as they arrive) or one file,
    which is read as the only matching file of its folder. ``format="kafka"`` reads a broker
    topic named in ``options``. Options such as ``maxFilesPerTrigger`` bound each batch.
    The state of streams is kept in RocksDB unless the session names another store.
    """
    configure(spark)
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB)
    options = dict(options or {})
    if format == "kafka":
        return read_messages(spark, path, format, options, streaming=True)
    if not _is_dir(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        options.setdefault("pathGlobFilter", name)
        path = folder
    return spark.readStream.schema(MESSAGES_SCHEMA).format(format).options(**options).load(path)
