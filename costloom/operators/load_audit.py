"""Load audits: staged-to-raw reconciliation, duplicate file detection and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    md5,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from costloom.functions.dates import folder_date, load_day
from costloom.functions.json_values import is_blank
from costloom.functions.money import exact_sum
from costloom.operators.record_fields import with_typed_fields
from costloom.operators.records import split_files
from costloom.session import tuned_for_small_files
from costloom.sources.scratch import materialize

# Number of salt buckets that files with the same digest are spread across.
NUM_SALT_BUCKETS = 256


def list_exports(files_df: DataFrame) -> DataFrame:
    """List each staged file with its folder date, size and checksum."""
    return files_df.select(
        "filename",
        folder_date().alias("folder_date"),
        octet_length("body").cast("bigint").alias("size_bytes"),
        md5("body").alias("body_md5"),
        "modified_ts",
    )


def load_status(listing_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return one row of load metrics for a file listing. A file is pending until it has a row in the raw table."""
    staged_df = listing_df.select("filename", "modified_ts", "size_bytes")
    loaded_df = raw_df.groupBy("filename").agg(
        count("*").alias("rows"), F.max("ingest_ts").alias("ingest_ts")
    )
    is_staged = col("size_bytes").isNotNull()
    is_loaded = col("rows").isNotNull()
    return staged_df.join(loaded_df, "filename", "full").agg(
        count_if(is_staged).alias("staged_files"),
        count_if(is_staged & is_loaded).alias("loaded_files"),
        count_if(~is_loaded).alias("pending_files"),
        coalesce(F.sum(when(~is_loaded, col("size_bytes"))), lit(0)).alias(
            "pending_bytes"
        ),
        F.min(when(~is_loaded, col("modified_ts"))).alias("oldest_pending_ts"),
        coalesce(F.sum("rows"), lit(0)).alias("raw_rows"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def recent_raw(raw_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently loaded records, breaking ties by filename and row number."""
    latest_df = raw_df.orderBy(desc("ingest_ts"), "filename", "file_row").limit(limit)
    return latest_df.select("filename", "file_row", "raw_json")


def load_reconciliation(files_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Reconcile staged and raw record counts per file. The verdict is ok, pending, mismatch or not_staged."""
    positions_df = (
        split_files(files_df)
        .select("filename", "file_row")
        .union(files_df.select("filename", lit(0)))
    )
    # Materialize the counts inside this context, where files are sent to Python in small batches.
    with tuned_for_small_files(files_df.sparkSession):
        staged_df = materialize(
            positions_df.groupBy("filename").agg(
                F.max("file_row").alias("staged_records")
            ),
            "counts",
        )
    loaded_df = raw_df.groupBy("filename").agg(
        count("*").alias("raw_rows"), count_distinct("file_row").alias("raw_positions")
    )
    staged_count = col("staged_records")
    raw_count = col("raw_rows")
    verdict = (
        when(staged_count.isNull(), "not_staged")
        .when((staged_count == raw_count) & (raw_count == col("raw_positions")), "ok")
        .when(raw_count == 0, "pending")
        .otherwise("mismatch")
    )
    joined_df = staged_df.join(loaded_df, "filename", "full").fillna(
        0, ["raw_rows", "raw_positions"]
    )
    return joined_df.withColumn("verdict", verdict)


def find_duplicate_exports(files_df: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's content, each with the original's filename."""
    digests_df = files_df.filter(~is_blank(col("body"))).select(
        "filename",
        col("modified_ts").alias("first_seen"),
        sha2("body", 256).alias("digest"),
        octet_length("body").cast("bigint").alias("size_bytes"),
    )
    return _find_duplicates_by_digest(digests_df).select(
        "filename", "original_filename", "size_bytes"
    )


def find_duplicate_raw_files(raw_df: DataFrame) -> DataFrame:
    """Return loaded files whose records were all loaded earlier under another name, with the double-counted cost.

    Each load is compared separately, so a duplicate is detected even if its original was later corrected. Two loads
    match if they have the same JSON text at the same positions. Loads with only null ``raw_json`` never match.
    """
    hashes = {
        f"hash_{seed}": xxhash64(lit(seed), "file_row", "raw_json") for seed in (1, 2)
    }
    aggs = [
        F.sum("raw_rows").alias("raw_rows"),
        exact_sum().alias("cost_usd"),
        F.max("has_text").alias("has_text"),
    ]
    # XOR is order-independent, so a load's 128-bit digest can be computed without collecting its records.
    digest = concat_ws(":", *(F.hex(bit_xor(name)) for name in hashes))
    loads_df = (
        with_typed_fields(raw_df, "cost_usd")
        .withColumns(
            {**hashes, "raw_rows": lit(1), "has_text": col("raw_json").isNotNull()}
        )
        .groupBy("filename", col("ingest_ts").alias("first_seen"), *hashes)
        .agg(*aggs)
        .groupBy("filename", "first_seen")
        .agg(digest.alias("digest"), *aggs)
    )
    duplicate_groups = _find_duplicates_by_digest(loads_df.filter("has_text")).groupBy(
        "filename", "original_filename"
    )
    return duplicate_groups.agg(
        F.sum("raw_rows").alias("raw_rows"), exact_sum().alias("doubled_cost")
    )


def _find_duplicates_by_digest(digests_df: DataFrame) -> DataFrame:
    """Return all but the earliest file for each ``digest``, each with its ``original_filename``.

    Digests are salted to avoid skew: a large group of duplicates is spread across buckets, and only the
    earliest file in each bucket enters the final comparison.
    """
    # Materialize the digests so they are computed once for both sides of the join below.
    salted_df = materialize(
        digests_df.withColumn(
            "salt", pmod(xxhash64("filename"), lit(NUM_SALT_BUCKETS))
        ),
        "digests",
    )
    original_filename = F.min("earliest").over(Window.partitionBy("digest"))["filename"]
    originals_df = (
        salted_df.groupBy("digest", "salt")
        .agg(F.min(struct("first_seen", "filename")).alias("earliest"))
        .select("digest", "salt", original_filename.alias("original_filename"))
    )
    return salted_df.join(originals_df, ["digest", "salt"]).filter(
        col("filename") != col("original_filename")
    )


def late_arrival_profile(line_items_df: DataFrame) -> DataFrame:
    """Return line count, cost and cumulative share of line items per vendor and usage-to-load lag in days."""
    window = Window.partitionBy("cloud_vendor")
    cumulative_share = F.sum("line_count").over(window.orderBy("lag_days")) / F.sum(
        "line_count"
    ).over(window)
    return (
        line_items_df.filter(col("usage_date").isNotNull())
        .groupBy("cloud_vendor", datediff(load_day(), "usage_date").alias("lag_days"))
        .agg(count("*").alias("line_count"), exact_sum().alias("total_cost"))
        .withColumn("arrived_share", cumulative_share)
    )
