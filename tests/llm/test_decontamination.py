import random
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_sorted,
    split_words,
)
from wardtally.llm import decontamination
from wardtally.llm.decontamination import (
    SEED_MASKS,
    SUBSTITUTIONS,
    WINDOW,
    find_benchmark_overlaps,
    drop_contaminated,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def brute_force_overlaps(text, item):
    """Return whether the text overlaps the benchmark item, checking every window of every alignment."""
    doc_words = split_words(text)
    item_words = split_words(item)
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if len(item_words) >= 7 and any(
            sum(matches[i : i + 13]) >= min(11, len(item_words))
            for i in range(len(matches))
        ):
            return True
    return False


def test_seed_masks_cover_every_substitution_pattern():
    for substituted_positions in combinations(range(WINDOW), SUBSTITUTIONS):
        placements = (
            (mask, start)
            for mask in SEED_MASKS
            for start in range(WINDOW - len(mask) + 1)
        )
        assert any(
            all(
                bit == "0" or pos not in substituted_positions
                for pos, bit in enumerate(mask, start)
            )
            for mask, start in placements
        )


@pytest.mark.parametrize("broadcast_seeds", [0, 10**6])
def test_overlaps_match_brute_force(spark, as_if_large, broadcast_seeds):
    rng = random.Random(2)
    items = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate([6, 7, 10, 13, 30, 45])
    ]
    texts = []
    for seed in range(100, 220):
        passage = rng.choice(items).split()[rng.choice([0, 0, 3]) :][
            : rng.choice([10, 11, 13, 20, 45])
        ]
        substitution_rate = rng.choice([0, 0.1, 0.25])
        passage = ", ".join(
            "other" if rng.random() < substitution_rate else word.title()
            for word in passage
        )
        prefix = generate_text(seed, rng.choice([0, 3, 40, 505]))
        suffix = generate_text(seed + 999, rng.choice([0, 9]))
        texts.append(f"{prefix}\n{passage} {suffix}")
    expected = [
        [
            item_id
            for item_id, item in enumerate(items)
            if brute_force_overlaps(text, item)
        ]
        for text in texts
    ]
    assert 30 < sum(map(bool, expected)) < 90
    actual = find_benchmark_overlaps(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, enumerate(items)),
        broadcast_seeds,
    )
    assert collect_sorted(actual.drop("first_word")) == collect_sorted(
        (doc_id, bool(ids), ids) for doc_id, ids in enumerate(expected)
    )


def test_instruction_shared_by_all_items_is_verified_once(spark, monkeypatch):
    instruction = generate_text(1, 16)
    original_possible_hits = decontamination._possible_hits
    hits = []

    def spy_possible_hits(*args):
        hits.extend(original_possible_hits(*args).collect())
        return original_possible_hits(*args)

    monkeypatch.setattr(decontamination, "_possible_hits", spy_possible_hits)
    items = create_benchmark_df(
        spark,
        (
            (n, f"task {n} {instruction} {n} {generate_text(100 + n, 9)}")
            for n in range(300)
        ),
    )
    actual = find_benchmark_overlaps(
        create_documents_df(
            spark, [f"one two {instruction} three", generate_text(2, 30)]
        ),
        items,
    )
    assert collect_sorted(actual) == [
        (0, True, list(range(300)), 2),
        (1, False, [], None),
    ]
    assert len(hits) == sum(16 - len(mask) + 1 for mask in SEED_MASKS) and all(
        hit.is_certain for hit in hits
    )


def test_items_with_shared_passage_are_distinguished_by_remaining_text(spark):
    rng = random.Random(3)
    shared_passages = [
        generate_text(seed, n_words) for seed, n_words in enumerate([7, 9, 10, 14])
    ]
    items = [
        f"{generate_text(10 + n, n % 3 * 3)} {shared_passages[n % 4]} {generate_text(50 + n % 8, n % 5 * 2)}"
        for n in range(24)
    ]
    texts = []
    for seed in range(200, 300):
        passage = rng.choice(items).split()[rng.randint(0, 6) :][: rng.randint(8, 16)]
        passage = " ".join("other" if rng.random() < 0.06 else word for word in passage)
        texts.append(
            f"{generate_text(seed, 5)} {passage} {generate_text(seed + 999, 5)}"
        )
    expected = [
        [
            item_id
            for item_id, item in enumerate(items)
            if brute_force_overlaps(text, item)
        ]
        for text in texts
    ]
    assert len(set(map(len, expected))) > 3
    actual = find_benchmark_overlaps(
        create_documents_df(spark, texts), create_benchmark_df(spark, enumerate(items))
    )
    assert collect_sorted(actual.select("doc_id", "item_ids")) == collect_sorted(
        enumerate(expected)
    )


def test_seeds_are_generated_only_at_benchmark_passage_starts(spark, monkeypatch):
    original_seeds = decontamination._seeds
    captured_seeds = []

    def spy_seeds(*args, **kwargs):
        captured_seeds.append(original_seeds(*args, **kwargs).collect())
        return original_seeds(*args, **kwargs)

    monkeypatch.setattr(decontamination, "_seeds", spy_seeds)
    # The item is synthetic. In the contaminated text, its first three words span a block boundary.
    item = " ".join(f"item{i}" for i in range(13))
    contaminated_text = f"{'other ' * 511}{item.upper()} end"
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, "other words"),
        (None, contaminated_text),
        (2, None),
        (3, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = create_benchmark_df(spark, [(5, item), (6, None)])
    expected = [
        (
            (doc_id, True, [5], 511)
            if text == contaminated_text
            else (doc_id, False, [], None)
        )
        for doc_id, text in rows
    ]
    assert collect_sorted(find_benchmark_overlaps(docs, items)) == collect_sorted(
        expected
    )
    assert {row.word for row in captured_seeds[-1]} == set(range(511, 522))


def test_edge_case_rows(spark, odd):
    suffix = " ".join(EDGE_CASE_ROWS[10][1].split()[-20:])
    items = create_benchmark_df(
        spark,
        2
        * [
            (1, suffix),
            (None, EDGE_CASE_ROWS[4][1]),
            (2, EDGE_CASE_ROWS[2][1]),
            (3, None),
            (4, ""),
        ],
    )
    actual = find_benchmark_overlaps(odd, items).collect()
    expected_contaminated = [
        (1 << 40, True, [1], 39_980),
        (7, True, [2], 0),
        (None, True, [], 0),
    ]
    assert (
        len(actual) == len(EDGE_CASE_ROWS)
        and collect_sorted(row for row in actual if row.contaminated)
        == expected_contaminated
    )
    expected_clean = [row for i, row in enumerate(odd.collect()) if i not in (2, 4, 10)]
    assert collect_sorted(drop_contaminated(odd, items)) == collect_sorted(
        expected_clean
    )


def test_empty_inputs(spark, no_documents):
    assert (
        find_benchmark_overlaps(
            no_documents, create_benchmark_df(spark, [(1, generate_text(1, 20))])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [generate_text(1, 20)]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )
