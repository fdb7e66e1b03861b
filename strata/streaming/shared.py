"""Append tables that several streams write at the same time.

Spark's file sink takes one stream per folder. A shared table therefore has a
folder, log and checkpoint for each writer, and its name in the catalog is a
view over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.payload import BRONZE_COLUMNS
from strata.operators.layers import BRONZE_SCHEMA, parse_messages
from strata.streaming.jobs import start_append
from strata.streaming.tables import Layer, LayerStore

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_PARTS = "spark.sql.shuffle.partitions"


@contextmanager
def stream_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Streams started inside run with the given setting; others keep the session's."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state in RocksDB instead of executor memory."""
    return stream_setting(spark, _STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def state_in_few_parts(spark: SparkSession, most: int = 8) -> AbstractContextManager[None]:
    """Streams started inside split their state into ``most`` parts at most.

    Each micro-batch loads and saves every part, however little it holds. Few
    parts suit a state that doesn't grow with the number of messages.
    """
    return stream_setting(spark, _PARTS, str(min(most, int(spark.conf.get(_PARTS)))))


class SharedTable:
    """One table of the given columns, to which each of ``writers`` appends."""

    def __init__(self, spark: SparkSession, root: str, table: str, schema: T.StructType, writers: Sequence[str]):
        self.table = table
        self.writers = tuple(writers)
        self.store = LayerStore(spark, root, [Layer(w, f"{table}_{w}", schema, True) for w in self.writers])

    def create(self) -> "SharedTable":
        self.store.create()
        parts = " UNION ALL ".join(f"SELECT * FROM {self.store.layers[w].table}" for w in self.writers)
        self.store.spark.sql(f"CREATE OR REPLACE VIEW {self.table} AS {parts}")
        return self

    def start(self, writer: str, rows: DataFrame, unique: Sequence[str] = (), available_now: bool = False) -> StreamingQuery:
        """Append a stream as ``writer``, which resumes from its own checkpoint.

        Of rows that share the ``unique`` columns only the first ever lands,
        whichever batch or restart the others arrive in. The stream remembers
        these columns of every row, on disk.
        """
        if not unique:
            return start_append(self.store, rows, writer, writer, available_now)
        with state_on_disk(self.store.spark):
            return start_append(self.store, rows.dropDuplicates(list(unique)), writer, writer, available_now)

    def scan(self) -> DataFrame:
        """All writers' rows as a batch."""
        return reduce(DataFrame.unionByName, [self.store.scan(w) for w in self.writers])

    def scan_table(self) -> DataFrame:
        """The same rows through the catalog name, newly landed files included."""
        for writer in self.writers:
            self.store.spark.catalog.refreshTable(self.store.layers[writer].table)
        return self.store.spark.table(self.table)

    def stream(self, job: str) -> DataFrame:
        """All writers' rows as a stream for ``job``."""
        return reduce(DataFrame.unionByName, [self.store.stream(w, job) for w in self.writers])


#: Messages of several brokers: where each stood in its broker, and the trip it carries.
FEED_COLUMNS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("hub_partition", T.IntegerType()),
        T.StructField("broker_offset", T.LongType()),
        T.StructField("enqueued_at", T.TimestampType()),
        T.StructField("partition_key", T.StringType()),
    ]
    + BRONZE_SCHEMA.fields
)


def start_feed(table: SharedTable, feed: str, messages: DataFrame, available_now: bool = False) -> StreamingQuery:
    """Append one broker's messages, each position in the broker once.

    ``messages`` come from :func:`strata.sources.messages.broker_messages`.
    """
    place = ("hub_partition", "broker_offset", "enqueued_at", "partition_key")
    rows = parse_messages(messages, BRONZE_COLUMNS, keep=place).withColumn("feed", F.lit(feed))
    return table.start(feed, rows, ("hub_partition", "broker_offset"), available_now)
