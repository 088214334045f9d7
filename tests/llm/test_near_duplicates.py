import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    make_shared_passage_texts,
    collect_sorted,
    split_words,
)
from wardtally.llm.alignment import edit_distances, within_edit_distance
from wardtally.llm.near_duplicates import (
    find_cluster_representatives,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from wardtally.llm.order_minhash import OrderMinHash, word_sequences
from wardtally.llm.queries import near_duplicates
from wardtally.llm.text_matcher import TextMatcher
from wardtally.llm.token_sets import exact_threshold
from wardtally.sources.scratch import materialize


def edit_distance(first, second):
    second, offsets = np.array(second), np.arange(len(second) + 1)
    row = offsets
    for prefix_length, item in enumerate(first, start=1):
        row = np.concatenate(
            [[prefix_length], np.minimum(row[1:] + 1, row[:-1] + (second != item))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def brute_force_clusters(texts):
    """Compare all pairs by exact word-level edit distance and merge the clusters of similar texts."""
    words = [list(map(hash, split_words(text))) for text in texts]
    counts, cluster_ids = list(map(Counter, words)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        max_length = max(len(words[a]), len(words[b]))
        is_candidate = (
            cluster_ids[a] != cluster_ids[b]
            and 5 * (counts[a] & counts[b]).total() >= 4 * max_length
        )
        if is_candidate and 5 * edit_distance(words[a], words[b]) <= max_length:
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, doc_id != cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


@pytest.fixture
def formed_pairs(monkeypatch):
    """Record the candidate pairs returned by the screening and alignment steps."""
    pairs_by_step = {"screened": [], "aligned": []}

    def make_spy(name):
        def spy(*args, original=getattr(TextMatcher, name), **kwargs):
            result = materialize(original(*args, **kwargs), name)
            pairs_by_step[name] += map(frozenset, result.select("a", "b").collect())
            return result

        return spy

    for name in pairs_by_step:
        monkeypatch.setattr(TextMatcher, name, make_spy(name))
    return pairs_by_step


def test_banded_alignment_is_exact():
    rng = random.Random(5)
    for _ in range(150):
        first = rng.choices(range(rng.choice([2, 5, 500])), k=rng.randint(0, 450))
        split_index = rng.randint(0, len(first))
        second = [
            item
            for item in first[split_index:] + first[: rng.choice([0, split_index])]
            if rng.random() < 0.9
        ] + [1, 2]
        distance = edit_distance(first, second)
        arrays = (np.array(first), np.array(second))
        assert within_edit_distance(*arrays, distance) and within_edit_distance(
            *reversed(arrays), distance
        )
        assert not within_edit_distance(*arrays, distance - 1)


def test_batched_edit_distances_are_exact():
    rng = random.Random(9)
    for alphabet_size, max_length in [(1, 9), (2, 3), (2, 90), (5, 90), (256, 90)] * 30:
        prefix, suffix = (bytes(rng.choice([0, 7])) for _ in range(2))
        middles = [
            bytes(rng.choices(range(alphabet_size), k=rng.randint(0, max_length)))
            for _ in range(rng.randint(2, 6))
        ]
        first, *others = (prefix + middle + suffix for middle in middles)
        assert list(edit_distances(first, others)) == [
            edit_distance(first, list(other)) for other in others
        ]


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(minima=3, sketches=400)
    blocks = [generate_text(seed, 200) for seed in range(8)]
    text = " ".join(blocks)
    variants = [
        text,
        apply_random_edits(text, 0, 16),
        " ".join(reversed(blocks)),
        f"{text} {text} {text}",
    ]
    original, *others = minhash.sketch(word_sequences(pa.array(variants)))
    edited_similarity, reordered_similarity, repeated_similarity = (
        np.mean(original == other) for other in others
    )
    assert (
        edited_similarity > 0.6
        and reordered_similarity < 0.08
        and repeated_similarity < 0.08
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "A, b c d e f g h x y",
        "k l m n o p q r s",
        "k l m n o p q x y",
    ]
    texts += ["one two", "One two!", "two"]
    clusters_df = cluster_near_duplicates(create_documents_df(spark, texts))
    assert [row[1] for row in collect_sorted(clusters_df)] == [0, 0, 2, 3, 4, 4, 6]


def test_clusters_match_brute_force_for_groups_chains_and_shared_passages(
    spark, as_if_large, formed_pairs, monkeypatch
):
    monkeypatch.setattr("wardtally.llm.near_duplicates._TILE_SIDE", 8)
    rng = random.Random(6)
    passage = generate_text(1, 70)
    chain = [generate_text(2, 120)]
    for seed in range(40):
        chain.append(apply_random_edits(chain[-1], seed, rng.randint(3, 15)))
    texts = chain + [
        apply_random_edits(generate_text(3, 100), seed, rng.randint(1, 16))
        for seed in range(120)
    ]
    texts += [
        f"{generate_text(seed, rng.randint(8, 40))} {passage}"
        for seed in range(1000, 1070)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randint(3, 20))}"
        for seed in range(2000, 2030)
    ]
    texts += [generate_text(4, 50)] * 60 + ["la " * 100, "la " * 110, "la " * 200]
    rng.shuffle(texts)
    assert collect_sorted(
        cluster_near_duplicates(create_documents_df(spark, texts))
    ) == collect_sorted(brute_force_clusters(texts))
    assert (
        len(set(formed_pairs["aligned"]))
        == len(formed_pairs["aligned"])
        < 5 * len(texts)
    )


def test_clusters_duplicates_that_collide_only_in_hot_buckets_of_a_shared_passage(
    spark, monkeypatch
):
    monkeypatch.setattr("wardtally.llm.near_duplicates._TILE_SIDE", 4)
    texts = make_shared_passage_texts(60)
    expected = [(doc_id, doc_id % 60, doc_id >= 60) for doc_id in range(120)]
    assert collect_sorted(
        cluster_near_duplicates(create_documents_df(spark, texts))
    ) == collect_sorted(expected)


def test_skips_alignment_when_all_candidates_are_versions_of_one_document(
    spark, formed_pairs
):
    texts = [
        generate_text(1, 100),
        generate_text(1, 110),
        generate_text(2, 100),
        generate_text(2, 110),
    ]
    versions_df = spark.createDataFrame(
        list(zip("abcd", [1, 1, 2, 3], texts)), "digest string, first long, text string"
    )
    assert collect_sorted(
        find_cluster_representatives(versions_df).select("digest", "leader")
    ) == list(zip("abcd", [1, 1, 2, 2]))
    assert len(formed_pairs["aligned"]) == 1


def test_duplicate_with_moved_passage_passes_screening(spark):
    # The moved passage contains all the shingles that occur only once.
    passage = generate_text(11, 30)
    repeated_text = " ".join([generate_text(12, 10)] * 40)
    matcher = TextMatcher(OrderMinHash(), exact_threshold(0.8))
    docs = create_documents_df(
        spark, [f"{passage} {repeated_text}", f"{repeated_text} {passage}"]
    ).withColumnRenamed("doc_id", "node")
    entry_expr = "struct(node = 1 AS seeks, node, node AS component, outline, array(node) AS earlier)"
    tile_df = matcher.outlined(docs).selectExpr(
        f"sort_array(collect_list({entry_expr})) AS entries"
    )
    assert collect_sorted(matcher.aligned(matcher.screened(tile_df, 1), docs, "a")) == [
        (1, 0, True)
    ]


def test_random_edits_are_matched_only_within_similarity_threshold(spark):
    rng = random.Random(7)
    originals = [generate_text(seed, rng.choice([40, 150, 600])) for seed in range(400)]
    copies = [
        apply_random_edits(text, n, round(len(text.split()) * rng.uniform(0.02, 0.26)))
        for n, text in enumerate(originals)
    ]
    cluster_ids = [
        row.class_id
        for row in sorted(
            cluster_near_duplicates(
                create_documents_df(spark, originals + copies)
            ).collect()
        )
    ]
    matched = np.equal(*np.split(np.array(cluster_ids), 2))
    pairs = [
        (original.split(), copy.split()) for original, copy in zip(originals, copies)
    ]
    edit_rates = np.array(
        [edit_distance(*pair) / max(map(len, pair)) for pair in pairs]
    )
    assert (
        matched[edit_rates <= 0.1].all()
        and not matched[edit_rates > 0.2].any()
        and (edit_rates > 0.2).sum() > 40
    )
    assert (
        matched[edit_rates <= 0.2].mean() >= 0.97
        and matched[(edit_rates > 0.15) & (edit_rates <= 0.2)].mean() >= 0.9
    )


@pytest.mark.parametrize(("passages", "words"), [(12, 25), (30, 8)])
def test_reordered_passages_generate_few_candidate_pairs(
    spark, formed_pairs, passages, words
):
    rng = random.Random(8)
    blocks = [generate_text(seed, words) for seed in range(passages)]
    texts = [" ".join(rng.sample(blocks, passages)) for _ in range(300)]
    texts += [
        apply_random_edits(text, seed, 15) for seed, text in enumerate(texts[:20])
    ]
    cluster_ids = {
        row.doc_id: row.class_id
        for row in cluster_near_duplicates(create_documents_df(spark, texts)).collect()
    }
    assert (
        all(cluster_ids[300 + doc_id] == cluster_ids[doc_id] for doc_id in range(20))
        and len(set(cluster_ids.values())) >= 295
    )
    assert len(set(formed_pairs["screened"])) < 0.01 * 320 * 319 / 2
    assert len(set(formed_pairs["aligned"])) == len(formed_pairs["aligned"])


def test_very_long_texts_are_aligned_without_truncation(spark):
    long_text = generate_text(9, 30_000)
    texts = [
        long_text,
        apply_random_edits(long_text, 0, 3000),
        f"{' '.join(long_text.split()[:23_000])} {generate_text(10, 7000)}",
    ]
    assert [
        row[1]
        for row in collect_sorted(
            cluster_near_duplicates(create_documents_df(spark, texts))
        )
    ] == [0, 0, 2]


def test_smallest_sample_corpus_matches_brute_force(spark, data_dir):
    texts = (
        pq.read_table(data_dir / "sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_sorted(
        near_duplicates(spark, str(data_dir / "sf0.001"))
    ) == collect_sorted(brute_force_clusters(texts))


def test_clusters_and_deduplicates_edge_case_rows(odd):
    cluster_ids = [7, 7, 7, 7, None, 3, 3, 3, -5, 6, 1 << 40, 8]
    expected = [
        (row[0], cluster_id, row[0] != cluster_id)
        for row, cluster_id in zip(EDGE_CASE_ROWS, cluster_ids)
    ]
    assert collect_sorted(cluster_near_duplicates(odd)) == collect_sorted(expected)
    retained_rows = [
        row for index, row in enumerate(odd.collect()) if index not in (1, 3, 5, 7)
    ]
    assert collect_sorted(drop_near_duplicates(odd)) == collect_sorted(retained_rows)


def test_empty_input_returns_no_rows(no_documents):
    assert cluster_near_duplicates(no_documents).count() == 0
