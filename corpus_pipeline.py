"""Convert raw documents to training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last preserve
their input columns, including extra ones. The first stage drops null, empty and very short texts. Texts are never
truncated, rows with the same id and text are treated identically, and an empty input table produces an empty
result.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from costloom.llm import bpe
from costloom.llm.decontamination import drop_contaminated
from costloom.llm.frames import WORD_PATTERN, stored
from costloom.llm.line_dedup import remove_repeated_chunks
from costloom.llm.near_dedup import drop_near_duplicates
from costloom.llm.quality import filter_by_quality
from costloom.llm.queries import BYTE_TOKENIZER, read_table, tokenizer_path
from costloom.session import cluster_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, drop texts with no words, and update ``n_chars``."""
    deduped_df = remove_repeated_chunks(docs, with_counts=False).filter(
        col("text").rlike(WORD_PATTERN)
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data folder's ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` and ``lossless``, a round-trip check that treats null text as empty."""
    vocabulary = bpe.Vocabulary(tokenizer_path(BYTE_TOKENIZER))
    decoded_df = bpe.round_trip(docs, vocabulary)
    lossless = col("decoded") == coalesce("text", lit(""))
    n_tokens = size("token_ids").cast("long")
    return decoded_df.select(
        "doc_id", "token_ids", n_tokens.alias("n_tokens"), lossless.alias("lossless")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data", help="the folder with the documents and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(cluster_session("corpus-pipeline"), options.data).write.parquet(options.output)
