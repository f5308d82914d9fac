"""Start streaming queries and await their termination."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from personmonth.sources.storage import Folder
from personmonth.sources.tables import read_stream

# State is unbounded without a watermark, so store it on disk rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class TableStream(Protocol):
    """Incrementally updates tables under ``output`` from the input table named ``source``."""

    source: ClassVar[str]
    output: Folder

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return a writer for each sink, keyed by checkpoint name."""

    def read(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""


def run_stream(
    stream: TableStream,
    tables: Folder,
    interval: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Process the files that arrived since the last run and return the result.

    With a trigger ``interval`` such as ``"5 minutes"``, poll for new files until stopped. If one
    query fails, the others are stopped and its error is raised.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writers = stream.writers(read_stream(tables, stream.source, bytes_per_batch))
    with ExitStack() as cleanup:
        queries = []
        with _apply_state_store_defaults(tables.spark):
            for name, writer in writers.items():
                checkpoint = stream.output / "checkpoints" / name
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint.path)
                )
                cleanup.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    return stream.read()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries copy them at startup."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
