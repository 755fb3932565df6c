import re
from itertools import combinations, pairwise
from random import Random
from unittest import mock

import numpy as np
import pytest

from costloom.llm import hyperminhash, near_dedup, queries, queries_sql
from costloom.llm.components import connected_components
from costloom.llm.near_dedup import SimilarityRule, near_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    query_documents,
)
from tests.rows import values


def brute_force_near_dedup(texts, rule):
    def extract_shingles(text):
        words = re.findall(rb"\S+", (text or "").encode().lower())
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(len(words), rule.shingle_words))
                )
            )
        )

    shingle_sets, roots = list(map(extract_shingles, texts)), list(range(len(texts)))
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= rule.percent * len(
            left_set | right_set
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def run_near_dedup(spark, texts, rule, **options):
    result_df = near_duplicates(make_documents_df(spark, texts), rule, **options)
    return sorted(values(result_df, "doc_id", "n_shingles", "component_id", "kept"))


def random_sketches(rng, count, size, shared=0):
    shared_hashes = rng.integers(0, 2**64, shared, np.uint64)
    hash_sets = [
        np.sort(
            np.append(shared_hashes, rng.integers(0, 2**64, size - shared, np.uint64))
        )
        for _ in range(count)
    ]
    return hyperminhash.compute_registers(hash_sets)


@pytest.mark.parametrize("corpus", ["medium_dir", "odd_corpus"])
def test_query_matches_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    rows = queries.near_dedup(spark, data_dir).collect()
    assert_same_rows(rows, query_documents(queries_sql.NEAR_DUPLICATE_GROUPS, data_dir))
    assert not all(row.kept for row in rows)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def make_text(prefix, start, end):
        return " ".join(f"{prefix}{number}" for number in range(start, end))

    at_threshold = [make_text("a", 0, 104), make_text("a", 0, 84)]
    below_threshold = [make_text("b", 0, 104), make_text("b", 0, 83)]
    chain = [
        make_text("c", start, start + 104)
        for start in Random(1).sample(range(0, 200, 10), 20)
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        generate_text(1, 30_000),
        replace_random_words(generate_text(1, 30_000), 1, 300),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = run_near_dedup(spark, texts, SimilarityRule())
    assert [row[2] for row in rows[:26]] == [0, 0, 2, 3, *[4] * 20, 24, 24]
    assert rows == brute_force_near_dedup(texts, SimilarityRule())


@pytest.mark.parametrize("block_bytes", [30_000, 100_000])
def test_group_exceeding_block_size_matches_brute_force(spark, block_bytes):
    base_text = generate_text(1, 150, 150)
    rule = SimilarityRule(3, 85)
    dissimilar_texts = [replace_random_words(base_text, seed, 6) for seed in range(20)]
    texts = [
        *dissimilar_texts,
        *(replace_random_words(text, 500, 1) for text in dissimilar_texts),
        *(replace_random_words(base_text, seed, seed % 6) for seed in range(100, 250)),
    ]
    expected = brute_force_near_dedup(texts, rule)
    assert len({row[2] for row in expected}) > 20
    assert run_near_dedup(spark, texts, rule, block_bytes=block_bytes) == expected


def test_texts_sharing_only_boilerplate_are_separated_without_tiling(spark):
    boilerplate = generate_text(1, 100, 100)
    rule = SimilarityRule(3, 85)
    texts = [f"{boilerplate} {generate_text(seed, 22)}" for seed in range(2, 200)]
    texts += [
        replace_random_words(text, seed, 1) for seed, text in enumerate(texts[:40])
    ]
    with mock.patch.object(
        near_dedup, "_outsider_tiles", wraps=near_dedup._outsider_tiles
    ) as tiling_spy:
        assert run_near_dedup(
            spark, texts, rule, block_bytes=20_000
        ) == brute_force_near_dedup(texts, rule)
    assert tiling_spy.call_args.args[0].isEmpty()


def test_register_encodes_leading_zeros_and_mantissa_bits():
    min_hash = 3 << 56 | 0b1_0000000101 << 41
    (registers,) = hyperminhash.compute_registers(
        [np.array([min_hash, min_hash + 2**50], np.uint64)]
    )
    assert dict(zip(np.flatnonzero(registers), registers[registers > 0])) == {
        3: (4 + 1) << 10 | 0b101
    }


@pytest.mark.parametrize("size", [40, 5000])
def test_jaccard_estimates_are_close_to_true_similarity(size):
    rng, estimates = np.random.default_rng(1), []
    for _ in range(100):
        registers = random_sketches(rng, 2, size, shared=size * 3 // 4)
        estimates += list(
            hyperminhash.estimate_jaccard(
                registers[0], size, registers[1:], np.array([size])
            )[0]
        )
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = random_sketches(np.random.default_rng(2), 400, 3000)
    collisions = [
        np.count_nonzero((left == right) & (left > 0))
        for left, right in combinations(registers, 2)
    ]
    assert np.mean(collisions) == pytest.approx(
        hyperminhash.expected_collisions(3000, np.array(3000)), rel=0.08
    )


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (999, leaf) for leaf in range(100, 110)
    ]
    roots = dict(
        values(
            connected_components(spark.createDataFrame(edges, "node long, root long"))
        )
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 110), 999], 100
    )
