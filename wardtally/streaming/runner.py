"""Run streaming queries that write to versioned tables through `foreachBatch`."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardtally.sources.files import join
from wardtally.sources.scratch import materialized

# Keep state in RocksDB rather than on the JVM heap, and checkpoint only each batch's changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings. By default, a stream processes all available data and then stops.

    Set `every` to a processing-time interval (such as "5 minutes") to keep it running until it is stopped.
    """

    files_per_batch: int | None = 10_000
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output: str,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
    large_state: bool = False,
) -> None:
    """Call `batch_handler` with each micro-batch of `stream_df` and its ID, resuming from the checkpoint in `output`.

    Set `large_state` for streams that keep state for every visit, so the state store defaults to RocksDB.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, "batch") as materialized_df:
            batch_handler(materialized_df, batch_id)

    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    with _state_store_defaults(
        stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF if large_state else {}
    ):
        query = writer.option("checkpointLocation", join(output, "checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for state store settings that are not already set on the session.

    A query copies the session config when it starts, so the defaults can safely be unset when the block exits.
    """
    settings = {
        f"spark.sql.streaming.stateStore.{name}": value
        for name, value in defaults.items()
    }
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
