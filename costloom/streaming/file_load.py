"""Streaming ingestion from the staging folder into the raw table and, optionally, the fact table."""

import hashlib
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from costloom.plans.curate import update_fact
from costloom.plans.ingest import BYTES_PER_BATCH, load_stage
from costloom.plans.load_history import LoadHistory
from costloom.session import tuned_for_small_files
from costloom.sources import generations
from costloom.sources.stage import Stage
from costloom.sources.warehouse import Warehouse
from costloom.streaming.runner import start_stream

log = logging.getLogger(__name__)


def start_load(
    stage: Stage,
    warehouse: Warehouse,
    curate: bool = False,
    interval: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Append each new file's records to the raw table and, with ``curate``, to the fact table.

    The stream carries only file metadata. Files are deduplicated against the load history, so a loaded file is not
    reopened after a batch replay or even a lost checkpoint. On storage that only Spark's readers can access, the
    stream emits each path once: run ``load_stage`` to ingest an unreadable file that was repaired in place there.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # An export's files are skipped until its marker arrives, and the stream does not emit them again.
        export_finished = (
            stage.has_own_export()
            and not batch_df.filter(generations.is_marker(col("filename"))).isEmpty()
        )
        load_stage(
            stage,
            warehouse,
            None if export_finished else stage.current(batch_df),
            bytes_per_batch,
        )
        # Update the load history now: one trigger may load a whole backlog, which count and status queries
        # would otherwise have to scan.
        LoadHistory(warehouse).loaded_files()
        if curate:
            update_fact(warehouse)

    if curate:
        update_fact(warehouse)
    stage_id = hashlib.sha256(stage.path.encode()).hexdigest()[:16]
    checkpoint = f"{warehouse.raw.path}/_checkpoints/{stage_id}"
    return start_stream(
        stage.arrivals(bytes_per_batch), load_batch, checkpoint, interval
    )


def refresh(
    stage: Stage,
    warehouse: Warehouse,
    curate: bool = False,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> int:
    """Load the entire backlog, wait for completion, and return the raw table's row count."""
    with tuned_for_small_files(warehouse.spark):
        start_load(
            stage, warehouse, curate, bytes_per_batch=bytes_per_batch
        ).awaitTermination()
    raw_row_count = LoadHistory(warehouse).raw_rows()
    log.info("%s holds %d rows", warehouse.raw.path, raw_row_count)
    return raw_row_count


@contextmanager
def loading_continuously(
    stage: Stage, warehouse: Warehouse, curate: bool = False, interval: str = "1 minute"
) -> Iterator[StreamingQuery]:
    """Poll for new files every ``interval`` while the block runs. All files that arrive before it ends are loaded."""
    with tuned_for_small_files(warehouse.spark):
        query = start_load(stage, warehouse, curate, interval)
        try:
            yield query
            # Wait twice: the first call may return after a listing that started before the last file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
