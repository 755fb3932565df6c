"""Queries that run each corpus operator on a data folder's full ``documents`` table with standard parameters.

Tokenizer files are read from the folder given by the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, crc32, get, length, sha2, size

from costloom.llm import bpe, quality, toxicity
from costloom.llm.decontamination import find_benchmark_items
from costloom.llm.licenses import scan_licenses
from costloom.llm.line_dedup import remove_repeated_chunks
from costloom.llm.near_dedup import SimilarityRule, near_duplicates
from costloom.llm.substring_dedup import remove_duplicate_substrings
from costloom.llm.token_counts import count_tokens
from costloom.llm.training_shards import write_shards
from costloom.sources.scratch import scratch_folder
from costloom.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's removal counts and a hash of the remainder."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary(tokenizer_path(BYTE_TOKENIZER))
    decoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    return decoded.select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus and return each document's cleaned text."""
    cleaned = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_removed_lines", "n_removed_chunks", "text"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed = quality.assess_quality(read_table(spark, data_dir, "documents"))
    return assessed.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_signals"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    clustered = near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityRule(shingle_words=3, percent=85),
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled binary shards in scratch space, and list every sequence with its slot."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = bpe.Vocabulary(tokenizer_path(BYTE_TOKENIZER))
    return write_shards(
        docs, vocabulary, scratch_folder(spark, "shards"), "epoch-1", CONTEXT_TOKENS
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and the names of all detected licenses."""
    best_match = get("licenses", 0)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license", "family", "dice")),
        col("licenses.license").alias("all_licenses"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of 20% of the ids for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.train(docs, labels.filter(~is_held_out)).score(
        docs.select("doc_id", "text")
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item within a 10% edit distance, and list the matching items."""
    with_matches = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return with_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        col("matches.item_id").alias("item_ids"),
        array_min("matches.distance").alias("min_distance"),
    )


QUERIES = (
    substring_dedup,
    bpe_round_trip,
    line_dedup,
    near_dedup,
    quality_rules,
    training_shards,
    license_scan,
    toxicity_scores,
    token_counts,
    decontamination,
)
