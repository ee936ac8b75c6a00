"""Write streams to a warehouse with exactly-once semantics.

The streaming checkpoint is stored next to the tables. On restart, Spark replays the unfinished
micro-batch, and the warehouse tracks whether it was already committed. No job sets a watermark,
because late-arriving rows are the corrections these tables are meant to capture.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.operators.columns import empty_table
from tallyshelf.session import clone_session
from tallyshelf.sinks.tables import Load
from tallyshelf.sinks.warehouse import Warehouse

# State is stored on executor disks, and each micro-batch uploads only the keys it changed.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def with_rocksdb_state(spark: SparkSession) -> SparkSession:
    """Clone the session with the RocksDB state store enabled, so state can exceed memory."""
    return clone_session(spark, _ROCKSDB_SETTINGS)


def run_deliveries(
    stream: DataFrame,
    read_landed: Callable[[], DataFrame],
    delivery_col: str,
    warehouse: Warehouse,
    load_pending: Callable[[Warehouse, DataFrame], None],
) -> None:
    """Run a batch job on streamed deliveries (pulls or days) identified by ``delivery_col``.

    Deliveries normally arrive complete and in order, any number per micro-batch. A micro-batch
    that overlaps the loaded range may hold duplicate or late data. In that case the job receives
    all rows landed so far and determines which are missing.
    """

    def process_batch(df: DataFrame, _: int) -> None:
        load_pending(
            warehouse, df if warehouse.precedes(df, delivery_col) else read_landed()
        )

    _run_stream(stream, warehouse, process_batch)


def run_increments(
    stream: DataFrame,
    warehouse: Warehouse,
    merge: Callable[[Warehouse, Load, DataFrame], None],
) -> None:
    """Merge each micro-batch as a single load, for input with arbitrary batch boundaries."""

    def process_batch(df: DataFrame, batch_id: int) -> None:
        if warehouse.has(batch_id):
            # Spark only updates streaming aggregation state if the batch is consumed.
            df.write.format("noop").mode("append").save()
        else:
            with warehouse.load([batch_id]) as load:
                merge(warehouse, load, df)

    _run_stream(stream, warehouse, process_batch)


def _run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    def run_in_job_session(df: DataFrame, batch_id: int) -> None:
        # The streaming session may have adaptive execution off, which also disables skew handling.
        process_batch(empty_table(warehouse.spark, df.schema).union(df), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(run_in_job_session)
    writer = writer.option("checkpointLocation", f"{warehouse.folder.path}/_stream")
    writer.trigger(availableNow=True).start().awaitTermination()
