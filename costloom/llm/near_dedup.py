"""Near-duplicate detection with HyperMinHash: LSH banding, Jaccard estimation, then exact verification.

Candidate pairs are never materialized as rows. Documents are deduplicated by shingle set, then assigned to
*candidate groups* so that any two sharing a band also share a group. Each task links the members of a group and
returns only a spanning forest, skipping pairs that are already connected.

A group too large for one task is randomly partitioned into blocks twice, which connects a cluster of
near-duplicates in linear time. Members outside its largest component are then compared against every block, in
bounded tiles, so no candidate is missed. If there are many such members, as when different texts share long
boilerplate, they are first regrouped by their rarest shingles. This prefix filter is exact and separates most of them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from costloom.llm import hyperminhash
from costloom.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    run_offsets,
    text_batches,
    rebatch_by_group,
)
from costloom.llm.components import connected_components
from costloom.llm.frames import (
    hint_shuffle_hash,
    row_key,
    stored,
    join_findings,
    exclude_by_keys,
)

_BATCH_BYTES = 2 << 20
# Per-document overhead in a block, on top of its text. Limits the number of short documents in a tile.
_ROW_BYTES = 2048
# Skip verification if a pair's estimated similarity is this many standard deviations below the threshold.
_ERROR_MARGIN_SIGMAS = 6
# Above this many blocks outside a group's largest component, regrouping is cheaper than tiling.
_BLOCK_COUNT_THRESHOLD = 4


@dataclass(frozen=True)
class SimilarityRule:
    """Documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words is one shingle.
    Bands are as wide as ``miss_rate`` allows: the probability that a pair exactly at the threshold shares no band.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    @property
    def band_width(self) -> int:
        return hyperminhash.band_width(self.percent / 100, self.miss_rate)


def near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), block_bytes: int = 4 << 20
) -> DataFrame:
    """Cluster near-duplicates, setting the ``n_shingles``, ``component_id`` and ``kept`` columns.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` is true for that document.
    All rows and other columns are preserved, and texts are never truncated. Null or blank texts have no shingles.
    These rows and rows with a null ``doc_id`` match nothing and are kept. Rows sharing a ``doc_id`` are treated as
    one document with the matches of all its texts. Each task holds two blocks of about ``block_bytes``.
    """

    def build_output_columns(finding: Column) -> dict[str, Column]:
        return {name: finding[name] for name in ("n_shingles", "component_id", "kept")}

    assignments = group_documents(docs, rule, block_bytes).distinct()
    findings = assignments.select(
        "key", struct("n_shingles", "component_id", "kept").alias("finding")
    )
    return join_findings(
        docs, stored(findings, "near-duplicates"), build_output_columns
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), block_bytes: int = 4 << 20
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with their columns unchanged."""
    return exclude_by_keys(
        docs,
        group_documents(docs, rule, block_bytes).filter(~col("kept")).select("key"),
    )


def group_documents(
    docs: DataFrame, rule: SimilarityRule, block_bytes: int
) -> DataFrame:
    """Return ``key, n_shingles, component_id, kept`` for each row of ``docs``."""
    sketches = stored(sketch_documents(docs, rule.shingle_words), "sketches")
    is_eligible = (col("n_shingles") > 0) & col("key.doc_id").isNotNull()
    canonical_keys = stored(
        sketches.filter(is_eligible)
        .groupBy("set_digest")
        .agg(F.min("key").alias("key")),
        "distinct-sets",
    )
    distinct_sketches = (
        sketches.join(canonical_keys, "key", "semi")
        .select("key", "n_bytes", "registers")
        .distinct()
    )
    distinct_sketches = stored(distinct_sketches, "distinct-sketches").withColumn(
        "node", col("key.doc_id")
    )
    roots = _find_component_roots(
        distinct_sketches,
        docs.select(row_key().alias("key"), "text"),
        rule,
        block_bytes,
    )

    with_node = sketches.join(
        canonical_keys.select("set_digest", col("key.doc_id").alias("node")),
        "set_digest",
        "left",
    )
    component = when(is_eligible, coalesce("root", "node")).otherwise(col("key.doc_id"))
    return with_node.join(roots, "node", "left").select(
        "key",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("key.doc_id")).alias("kept"),
    )


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``key, n_bytes, n_shingles``, a 128-bit ``set_digest`` and 512 bytes of ``registers`` for each row."""

    @arrow_udf("n_shingles long, set_digest binary, registers binary")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, registers = [], [], []
        for batch in text_batches(texts, _BATCH_BYTES):
            shingle_sets = hyperminhash.hash_shingles(batch, shingle_words)
            sizes += map(len, shingle_sets)
            digests += map(xxhash.xxh3_128_digest, shingle_sets)
            registers += map(bytes, hyperminhash.compute_registers(shingle_sets))
        fields = (
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(registers, pa.binary()),
        )
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "set_digest", "registers"]
        )

    sketches = docs.select(
        row_key().alias("key"),
        octet_length("text").alias("n_bytes"),
        sketch("text").alias("of"),
    )
    return sketches.select("key", "n_bytes", "of.*")


def _find_component_roots(
    sketches: DataFrame, texts: DataFrame, rule: SimilarityRule, block_bytes: int
) -> DataFrame:
    """Return ``node, root`` for every document connected to one with a smaller id."""
    members = _join_group_members(
        _build_candidate_groups(_lsh_bands(sketches, rule)),
        sketches,
        texts,
        block_bytes,
    )
    roots = connected_components(_find_edges(_assign_blocks(members), rule))
    if members.filter(col("blocks") > 1).isEmpty():
        return roots

    unresolved = _get_unresolved_members(members, roots, block_bytes)
    is_oversized = col("outer") > _BLOCK_COUNT_THRESHOLD
    if not unresolved.filter(is_oversized).isEmpty():
        texts = stored(
            unresolved.filter(is_oversized).select("key", "text").distinct(),
            "vast-neighbourhoods",
        )
        regrouped = _join_group_members(
            _build_candidate_groups(_prefix_filter_bands(texts, rule)),
            sketches,
            texts,
            block_bytes,
        )
        roots = connected_components(
            roots.unionByName(_find_edges(_assign_blocks(regrouped), rule))
        )
        unresolved = _get_unresolved_members(
            regrouped.union(unresolved.filter(~is_oversized).select(regrouped.columns)),
            roots,
            block_bytes,
        )
    return connected_components(
        roots.unionByName(_find_edges(_outsider_tiles(unresolved), rule))
    )


def _lsh_bands(sketches: DataFrame, rule: SimilarityRule) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_bands(registers: pa.Array) -> pa.Array:
        keys = hyperminhash.compute_band_keys(
            _to_register_matrix(registers), rule.band_width
        )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            pa.list_(pa.int64())
        )

    return sketches.select("node", explode(compute_bands("registers")).alias("band"))


def _prefix_filter_bands(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Use each text's rarest shingles as bands, keeping just enough to guarantee that matching texts share one.

    If two texts share ``n`` shingles, the rarest of these sorts before each text's ``n - 1`` most frequent shingles.
    """

    @arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (
            chunk for batch in batches for chunk in text_batches(batch, _BATCH_BYTES)
        ):
            hash_sets = hyperminhash.hash_shingles(chunk, rule.shingle_words)
            yield pa.array(
                [hashes.view(np.int64) for hashes in hash_sets], pa.list_(pa.int64())
            )

    shingle_sets = texts.select(
        "key", compute_shingles.asNondeterministic()("text").alias("set")
    )
    min_overlap = ceil(F.size("set").cast("long") * rule.percent / 100).cast("int")
    shingles = shingle_sets.withColumn("needed", min_overlap).select(
        "key", "needed", explode("set").alias("band")
    )
    shared_shingles = stored(
        shingles.groupBy("band").count().filter(col("count") > 1), "shared-shingles"
    )
    rarest_first = sort_array(collect_list(struct("count", "band")))["band"]
    by_text = (
        shingles.join(shared_shingles, "band")
        .groupBy("key", "needed")
        .agg(rarest_first.alias("bands"))
    )
    prefix = F.slice("bands", 1, greatest(F.size("bands") - col("needed") + 1, lit(0)))
    return stored(
        by_text.select(col("key.doc_id").alias("node"), explode(prefix).alias("band")),
        "rare-shingles",
    )


def _build_candidate_groups(node_bands: DataFrame) -> DataFrame:
    """Convert ``node, band`` rows to ``home, node`` group memberships, for bands shared by multiple documents.

    A band's ``leader`` is its smallest node, and its group id (``home``) is the smallest leader across that node's
    bands. This collapses the many bands shared by near-duplicates into one group, so each text is shuffled about once.
    """
    node_ranges = node_bands.groupBy("band").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_bands = stored(
        node_ranges.filter(col("leader") < col("last")).drop("last"), "shared-bands"
    )
    node_leaders = stored(
        node_bands.join(hint_shuffle_hash(shared_bands), "band")
        .select("leader", "node")
        .distinct(),
        "leaders",
    )
    leader_groups = stored(
        node_leaders.groupBy("node").agg(F.min("leader")).toDF("leader", "home"),
        "homes",
    )
    return node_leaders.join(leader_groups, "leader").select("home", "node").distinct()


def _join_group_members(
    candidate_groups: DataFrame, sketches: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Join each group member to its ``registers``, its ``text`` and the number of ``blocks`` its group needs."""
    members = stored(candidate_groups.join(sketches, "node"), "neighbours")
    block_counts = stored(
        members.groupBy("home").agg(
            _required_block_count(lit(True), block_bytes).alias("blocks")
        ),
        "blocks",
    )
    member_texts = texts.join(
        hint_shuffle_hash(members.select("key")), "key", "semi"
    ).distinct()
    return stored(
        members.join(block_counts, "home").join(member_texts, "key"), "candidates"
    )


def _required_block_count(condition: Column, block_bytes: int) -> Column:
    total_bytes = F.sum(
        when(condition, col("n_bytes").cast("long") + _ROW_BYTES).otherwise(0)
    )
    return least(ceil(total_bytes / block_bytes), count_if(condition))


def _assign_blocks(members: DataFrame) -> DataFrame:
    replicated = members.withColumn(
        "deal", explode(sequence(lit(1), least("blocks", lit(2))))
    )
    block = pmod(xxhash64("node", "deal"), col("blocks"))
    return replicated.withColumns(
        {"tile": xxhash64("home", "deal", block), "root": col("node")}
    )


def _get_unresolved_members(
    members: DataFrame, roots: DataFrame, block_bytes: int
) -> DataFrame:
    """Return the members of multi-block groups that still contain more than one component.

    ``core`` is the root of the largest component. ``inner`` and ``outer`` are the core and non-core block counts.
    """
    large_groups = members.filter(col("blocks") > 1).join(roots, "node", "left")
    large_groups = large_groups.withColumn("root", coalesce("root", "node"))
    component_sizes = large_groups.groupBy("home", "root").count()
    cores = stored(
        component_sizes.groupBy("home").agg(
            F.max(struct("count", "root"))["root"].alias("core")
        ),
        "cores",
    )
    is_non_core = col("root") != col("core")
    block_counts = [
        _required_block_count(is_non_core, block_bytes).alias("outer"),
        _required_block_count(~is_non_core, block_bytes).alias("inner"),
    ]
    unresolved_groups = (
        large_groups.join(cores, "home")
        .groupBy("home", "core")
        .agg(*block_counts)
        .filter(col("outer") > 0)
    )
    return stored(
        large_groups.join(stored(unresolved_groups, "divided"), "home"), "unsettled"
    )


def _outsider_tiles(unsettled: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks that includes at least one non-core block."""
    is_non_core = col("root") != col("core")
    non_core_blocks = col("outer")
    core_blocks = col("inner")
    node_hash = xxhash64("node")
    block = when(is_non_core, pmod(node_hash, non_core_blocks)).otherwise(
        non_core_blocks + pmod(node_hash, core_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_non_core, non_core_blocks + core_blocks).otherwise(non_core_blocks) - 1,
    )
    replicated = unsettled.withColumn("partner", explode(partner_blocks))
    return replicated.withColumn(
        "tile", xxhash64("home", least(block, "partner"), greatest(block, "partner"))
    )


def _find_edges(tiles: DataFrame, rule: SimilarityRule) -> DataFrame:
    sorted_tiles = (
        tiles.select("tile", "root", "registers", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return sorted_tiles.mapInArrow(
        partial(_find_edges_in_tiles, rule=rule), "node long, root long"
    )


def _find_edges_in_tiles(
    batches: Iterable[pa.RecordBatch], rule: SimilarityRule
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_group(batches, "tile", "text", _BATCH_BYTES):
        candidates = _Candidates(rows, rule)
        old_roots = rows["root"].to_numpy().astype(np.int64)
        new_roots = old_roots.copy()
        for first, end in pairwise(run_offsets(rows["tile"].to_numpy())):
            candidates.connect(first, end, new_roots)
        yield pa.record_batch(
            {
                "node": old_roots[new_roots < old_roots],
                "root": new_roots[new_roots < old_roots],
            }
        )


class _Candidates:
    """The documents in a batch of tiles, with their LSH bands, registers and exact shingle sets."""

    def __init__(self, rows: pa.Table, rule: SimilarityRule):
        self._percent = rule.percent
        self._registers = _to_register_matrix(rows["registers"])
        self._bands = hyperminhash.compute_band_keys(self._registers, rule.band_width)
        self._sets = hyperminhash.encode_shingles(
            rows["text"].combine_chunks(), rule.shingle_words
        )
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._marks = np.zeros(max(shingles[-1] for shingles in self._sets) + 1, bool)

    def connect(self, first: int, end: int, roots: np.ndarray) -> None:
        """Merge the components of matching rows in one tile, updating ``roots`` in place to their smallest root."""
        tile_roots = roots[first:end]
        for row in range(first + 1, end):
            candidates = self._promising(
                row, first + np.flatnonzero(roots[first:row] != roots[row])
            )
            batch_size = 1
            # Verify the most similar candidates first: one match lets us skip the rest of that component.
            while len(candidates):
                matched_roots = np.append(
                    roots[self._verified(row, candidates[:batch_size])], roots[row]
                )
                tile_roots[np.isin(tile_roots, matched_roots)] = matched_roots.min()
                candidates = candidates[batch_size:][
                    roots[candidates[batch_size:]] != roots[row]
                ]
                batch_size = 8 * batch_size

    def _promising(self, row: int, candidates: np.ndarray) -> np.ndarray:
        size = self._sizes[row]
        candidate_sizes = self._sizes[candidates]
        candidates = candidates[
            100 * np.minimum(size, candidate_sizes)
            >= self._percent * np.maximum(size, candidate_sizes)
        ]
        candidates = candidates[
            (self._bands[candidates] == self._bands[row]).any(axis=1)
        ]
        estimates, buckets = hyperminhash.estimate_jaccard(
            self._registers[row],
            size,
            self._registers[candidates],
            self._sizes[candidates],
        )
        threshold = self._percent / 100
        may_match = estimates >= threshold - _ERROR_MARGIN_SIGMAS * np.sqrt(
            threshold * (1 - threshold) / buckets
        )
        return candidates[may_match][np.argsort(-estimates[may_match])]

    def _verified(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self._marks[self._sets[row]] = True
        is_shared = self._marks[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._marks[self._sets[row]] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlap
            >= self._percent * (self._sizes[row] + self._sizes[candidates] - overlap)
        ]


def _to_register_matrix(registers: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        flatten_to_bytes(registers)[0].view("<u2").reshape(-1, hyperminhash.NUM_BUCKETS)
    )
