"""Base class for streaming aggregates that merge each micro-batch into a stored table.

Billing line items can arrive weeks late, so no watermark could safely evict Spark's streaming state. The
stored table holds the state instead: the query is stateless, and old days cost nothing until they are updated.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from costloom.functions.dates import is_in_dates
from costloom.operators.relational import collect_distinct_days
from costloom.sources.stored_table import Progress
from costloom.sources.warehouse import Warehouse
from costloom.streaming.runner import start_stream

# Periodically compact the table with a full rewrite to limit the number of writes a read has to scan.
BATCHES_PER_REWRITE = 100


class LiveTable(ABC):
    """An aggregate table that is updated incrementally from a stream.

    Subclasses define the table's ``name`` and ``columns`` and an aggregate function for each measure; the
    remaining columns form the grouping key. If ``day_column`` is set, a batch overwrites only the affected days.
    """

    name: str
    columns: str
    measures: Mapping[str, Callable[[str], Column]]
    day_column: str | None = None

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(
            self.name, StructType.fromDDL(self.columns), self.day_column
        )

    @abstractmethod
    def contributions(self, batch_df: DataFrame) -> DataFrame:
        """Project a batch onto the table's key and measure columns for aggregation."""

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint in the table directory."""
        return start_stream(
            stream_df, self.apply_batch, f"{self.table.path}/_checkpoint", interval
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch idempotently. The batch ID is committed with the rows, so replays are skipped."""
        last_batch_id = self.table.position("batch")
        if batch_id == last_batch_id:
            return
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.table.path} is at batch {last_batch_id}, but its checkpoint at {batch_id}"
            )
        updates_df = self.contributions(batch_df)
        existing_df = self.table.read()
        progress = Progress("batch", batch_id)
        if self.day_column is None or batch_id % BATCHES_PER_REWRITE == 0:
            self.table.replace(self._merge(existing_df, updates_df), progress)
        else:
            is_affected_day = is_in_dates(
                col(self.day_column), collect_distinct_days(updates_df, self.day_column)
            )
            self.table.replace_days(
                self._merge(existing_df.filter(is_affected_day), updates_df), progress
            )

    def _merge(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        schema = self.table.schema
        keys = [name for name in schema.names if name not in self.measures]
        agg_exprs = [
            agg_fn(name).cast(schema[name].dataType).alias(name)
            for name, agg_fn in self.measures.items()
        ]
        return existing_df.unionByName(updates_df).groupBy(*keys).agg(*agg_exprs)
