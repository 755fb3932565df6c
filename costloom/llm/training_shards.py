"""Write and read token ids as binary shards that are pre-shuffled into training order.

Documents are sorted by ``doc_id``, terminated with an end token and concatenated into one stream, which is split
into fixed-length sequences. A keyed permutation assigns each sequence a slot (its position in training order).
Shard ``n`` stores a range of slots at a fixed stride, as raw little-endian unsigned integers. Training can therefore
read the files sequentially and only needs the next slot number to resume.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    col,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    substring,
)

from costloom.llm.arrays import (
    flatten_to_bytes,
    run_offsets,
    bytes_to_arrow_array,
    rebatch_by_group,
)
from costloom.llm.bpe import Vocabulary
from costloom.llm.feistel import FeistelPermutation
from costloom.llm.frames import step_settings, stored
from costloom.sources import filesystem
from costloom.sources.task_files import resolve_filesystem, write_atomic

LAYOUT_FILE = "layout.json"
INDEX_FOLDER = "index"

_INDEX_SCHEMA = "slot long, sequence_no long, shard long, byte_offset long, n_tokens long, doc_ids array<long>, sha256 string"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    token_bytes: int
    end_token_id: int
    key: str

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)


def write_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 2048,
    end_token: str = "<|endoftext|>",
    waves: int = 4,
) -> DataFrame:
    """Write the corpus to a new ``folder`` and return its index: one row per sequence, with its location and doc ids.

    The output depends only on the documents and these arguments, not on the partitioning. Slots are written in
    ``waves`` to limit shuffle disk usage to one wave's tokens at a time. ``layout.json`` is written last, after
    checking that all shards are present; a folder without it is incomplete. Each task holds one shard in memory.

    A null or empty text produces only an end token, and a long text spans multiple sequences. The last sequence is
    padded with end tokens, which its ``n_tokens`` excludes. Ties on ``doc_id`` are broken by text, nulls sort first,
    and duplicate rows are preserved. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    token_bytes = 2 if vocabulary.size <= 1 << 16 else 4
    end_token_id = vocabulary.special_ids[end_token]
    stream, n_tokens = _build_token_stream(docs, vocabulary, token_bytes, end_token_id)
    layout = ShardLayout(
        -(-n_tokens // sequence_length),
        sequence_length,
        sequences_per_shard,
        token_bytes,
        end_token_id,
        key,
    )

    filesystem.make_folder(spark, folder)
    folder = filesystem.resolve_mount_path(spark, folder)
    fragments = _split_into_fragments(stream, layout)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wave_bounds = sorted(
        {max(1, layout.n_shards) * wave // waves for wave in range(waves + 1)}
    )
    for start, end in pairwise(wave_bounds):
        n_tasks = min(n_partitions, end - start)
        wave = fragments.filter((col("shard") >= start) & (col("shard") < end))
        partitioned = wave.repartitionById(
            n_tasks, ((col("shard") - start) * n_tasks / (end - start)).cast("int")
        )
        sorted_df = partitioned.sortWithinPartitions("slot", "position")
        index_df = sorted_df.mapInArrow(
            partial(_write_partition, folder=folder, layout=layout), _INDEX_SCHEMA
        )
        with step_settings(spark):
            index_df.write.mode("append").parquet(f"{folder}/{INDEX_FOLDER}")

    shards = spark.read.load(folder, "binaryFile", pathGlobFilter="shard-*.bin")
    if (
        shards.agg(F.sum("length")).first()[0] or 0
    ) != layout.n_sequences * layout.stride:
        raise OSError(
            f"shards are missing from {folder}; can every executor reach that folder?"
        )
    _write_file(f"{folder}/{LAYOUT_FILE}", json.dumps(asdict(layout)).encode())
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/{INDEX_FOLDER}")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Meant for training jobs; does not need Spark."""
    fs, path = resolve_filesystem(folder)
    with fs.open_input_stream(f"{path}/{LAYOUT_FILE}") as file:
        layout = ShardLayout(**json.loads(file.read()))
    first_shard, slot_offset = divmod(
        min(first_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as file:
            file.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, f"<u{layout.token_bytes}")


def shard_name(shard: int) -> str:
    """Return the file name of a shard. Names sort in training order."""
    return f"shard-{shard:08d}.bin"


def _build_token_stream(
    docs: DataFrame, vocabulary: Vocabulary, token_bytes: int, end_token_id: int
) -> tuple[DataFrame, int]:
    """Return each document's packed ``tokens`` and ``position`` in the stream, along with the total token count."""

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in batches:
            token_ids = vocabulary.encode(batch["text"])
            offsets = token_ids.offsets.to_numpy().astype(np.int64)
            data = np.insert(
                token_ids.flatten().to_numpy().astype(f"<u{token_bytes}"),
                offsets[1:],
                end_token_id,
            )
            offsets += np.arange(len(offsets))
            tokens = bytes_to_arrow_array(
                data, offsets * token_bytes, pa.large_binary()
            ).cast(pa.binary())
            span_columns = {
                "position": batch_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {
                    "part": batch["part"],
                    "doc_id": batch["doc_id"],
                    **span_columns,
                    "tokens": tokens,
                }
            )
            batch_offset += offsets[-1]

    texts = docs.select(col("doc_id").cast("long"), "text")
    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    schema = "part int, doc_id long, position long, n_tokens long, tokens binary"
    tokenized = stored(
        sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
            tokenize_partition, schema
        ),
        "tokens",
    )

    # One row per upstream partition, which keeps the unpartitioned window and the broadcast small.
    partition_sizes = tokenized.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offsets = stored(
        partition_sizes.withColumn(
            "before", F.sum("size").over(Window.orderBy("part")) - col("size")
        ),
        "parts",
    )
    stream = tokenized.join(broadcast(partition_offsets), "part").withColumn(
        "position", col("before") + col("position")
    )
    return stream, partition_offsets.agg(F.sum("size")).first()[0] or 0


def _split_into_fragments(stream: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries into one row per fragment, with its sequence's slot and shard."""
    permutation = FeistelPermutation(layout.n_sequences, layout.key)

    @arrow_udf("array<long>")
    def assign_slots(sequences: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            sequences.offsets, permutation.forward(sequences.values.to_numpy())
        )

    start = col("position")
    length = layout.sequence_length
    first_seq, last_seq = (
        call_function("div", pos, lit(length))
        for pos in (start, start + col("n_tokens") - 1)
    )
    exploded = stream.select(
        "*",
        posexplode(assign_slots(sequence(first_seq, last_seq))).alias("step", "slot"),
    )
    sequence_no = first_seq + col("step")
    low = greatest(sequence_no * length - start, lit(0))
    high = least((sequence_no + 1) * length - start, col("n_tokens"))
    return exploded.select(
        call_function("div", col("slot"), lit(layout.sequences_per_shard)).alias(
            "shard"
        ),
        "slot",
        sequence_no.alias("sequence_no"),
        "position",
        "doc_id",
        substring(
            "tokens", low * layout.token_bytes + 1, (high - low) * layout.token_bytes
        ).alias("tokens"),
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    padding = (
        layout.end_token_id.to_bytes(layout.token_bytes, "little")
        * layout.sequence_length
    )
    for rows in rebatch_by_group(
        batches, "shard", "tokens", layout.stride * layout.sequences_per_shard
    ):
        for start, end in pairwise(run_offsets(rows["shard"].to_numpy())):
            (shard,) = rows[start:end].combine_chunks().to_batches()
            data, offsets = flatten_to_bytes(shard["tokens"])
            slot_bounds = run_offsets(shard["slot"].to_numpy())
            records = [
                data[low:high].tobytes() + padding[high - low :]
                for low, high in pairwise(offsets[slot_bounds])
            ]
            _write_file(
                f"{folder}/{shard_name(shard['shard'][0].as_py())}", b"".join(records)
            )
            yield pa.record_batch(
                {
                    **{
                        name: shard[name].take(slot_bounds[:-1])
                        for name in ("slot", "sequence_no", "shard")
                    },
                    "byte_offset": np.arange(len(records)) * layout.stride,
                    "n_tokens": np.diff(offsets[slot_bounds]) // layout.token_bytes,
                    "doc_ids": pa.ListArray.from_arrays(
                        slot_bounds.astype(np.int32), shard["doc_id"]
                    ),
                    "sha256": [
                        hashlib.sha256(record).hexdigest() for record in records
                    ],
                }
            )


def _write_file(path: str, content: bytes) -> None:
    """Write a file atomically. Retried or concurrent task attempts write identical bytes, so this is idempotent."""
    write_atomic(*resolve_filesystem(path), content)
