import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    collect_sorted,
    split_words,
)
from wardtally.llm.arrays import WORD_PATTERN, hash_words
from wardtally.llm.line_dedup import drop_duplicate_lines, duplicate_line_report
from wardtally.llm.queries import deduplicated_lines
from wardtally.llm.similar_lines import word_sets
from wardtally.llm.token_sets import Rarity


def brute_force_line_dedup(texts, threshold=Fraction(4, 5)):
    """Deduplicate lines by Jaccard similarity, comparing each with every earlier line that shares a word."""
    set_sizes, inverted_index = [], defaultdict(list)
    for doc_id, text in enumerate(texts):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            words = set(split_words(line))
            overlap_counts = Counter(
                line_id for word in words for line_id in inverted_index[word]
            )
            numerator, denominator = threshold.as_integer_ratio()
            if not any(
                n * denominator >= numerator * (len(words) + set_sizes[line_id] - n)
                for line_id, n in overlap_counts.items()
            ):
                kept_lines.append(line)
            for word in words:
                inverted_index[word].append(len(set_sizes))
            set_sizes.append(len(words))
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_word_hashes_are_equal_iff_words_are_equal():
    long_word = "abcdefgh12345678"
    texts = ["One, two\u2014ONE\u00a0\u00c9t\u00e9 \u00e9T\u00c9", "", "--"]
    texts.append(f"{long_word} {long_word}x {long_word[8:]}{long_word[:8]} {long_word}")
    hashes, lengths = hash_words(pa.array(texts))
    words = [word for text in texts for word in split_words(text)]
    assert lengths.tolist() == [5, 0, 0, 4]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes)) == 6


def test_word_boundaries_match_word_pattern_for_every_character():
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    word_char_flags = pc.match_substring_regex(
        pc.utf8_lower(pa.array(characters)), WORD_PATTERN
    ).to_pylist()
    lengths = hash_words(pa.array([f"a{character}b" for character in characters]))[1]
    assert lengths.tolist() == [
        1 if is_word_char else 2 for is_word_char in word_char_flags
    ]


def test_rarity_aggregates_counts_across_partitions(spark):
    lines = create_documents_df(
        spark, ["often"] * 40 + ["often twice once", "twice often"]
    ).repartition(5)
    rarity = Rarity.count(lines)
    tokens_by_rarity = word_sets(pa.array(["once", "twice", "often"]))[0]
    assert (
        rarity.rarest_first(*word_sets(pa.array(["twice often once"]))).tolist()
        == tokens_by_rarity.tolist()
    )
    assert rarity.may_recur(tokens_by_rarity).tolist() == [False, True, True]


def test_drops_near_duplicates_of_already_dropped_lines(spark):
    texts = ["a b c d\n\n---\nD, c; B a!", "a b c d e\n---", "a b c d e f\na b c x"]
    expected = [(0, 4, 1, "a b c d\n\n---"), (1, 2, 1, "---"), (2, 2, 1, "a b c x")]
    assert (
        collect_sorted(duplicate_line_report(create_documents_df(spark, texts)))
        == expected
    )


def test_hash_collisions_do_not_cause_false_duplicates(spark):
    word_a, word_b = "7214209", "11875025"
    assert len(set(word_sets(pa.array([word_a, word_b]))[0])) == 1
    texts = [
        word_a,
        word_b,
        f"k l m n {word_a}",
        f"k l m n {word_b}",
        f"a b {word_a} {word_b}",
        f"a b c {word_a} {word_b}",
    ]
    actual = collect_sorted(duplicate_line_report(create_documents_df(spark, texts)))
    assert actual == collect_sorted(brute_force_line_dedup(texts)) and [
        row[2] for row in actual
    ] == [0, 0, 0, 0, 0, 1]


def test_deduplicates_only_lines_with_words_regardless_of_first_character(spark):
    characters = [chr(code) for code in range(0x100) if chr(code) != "\n"]
    texts = [
        "\n".join(characters),
        "\n\n".join(characters),
        "\n".join(f"{character} x" for character in characters),
        "p q\n\nr s\n",
    ]
    assert collect_sorted(
        duplicate_line_report(create_documents_df(spark, texts * 2))
    ) == collect_sorted(brute_force_line_dedup(texts * 2))


def test_null_and_empty_texts_have_no_lines(spark):
    actual = duplicate_line_report(create_documents_df(spark, [None, "", "\n"]))
    assert collect_sorted(actual) == [(0, 0, 0, None), (1, 0, 0, ""), (2, 2, 0, "\n")]


@pytest.mark.parametrize(
    "threshold, block_entries", [("0.8", 10_000), ("0.8", 8), ("0.55", 30)]
)
def test_line_clusters_near_threshold_match_brute_force(
    spark, as_if_large, threshold, block_entries
):
    rng, lines = random.Random(1), []
    clusters = [
        (8, 150),
        (25, 300),
        (60, 60),
        (150, 40),
        (170, 40),
        (330, 30),
        (1500, 12),
    ]
    for seed, (n_words, n_variants) in enumerate(clusters):
        lines += [
            apply_random_edits(
                generate_text(seed, n_words), edit_seed, rng.randint(1, n_words // 5)
            )
            for edit_seed in range(n_variants)
        ]
    lines += [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 9))) for _ in range(400)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 9]) for start in range(0, len(lines), 9)]
    actual = duplicate_line_report(
        create_documents_df(spark, texts), float(threshold), block_entries
    )
    assert collect_sorted(actual) == collect_sorted(
        brute_force_line_dedup(texts, Fraction(threshold))
    )


def test_smallest_sample_corpus_matches_brute_force(spark, data_dir):
    texts = (
        pq.read_table(data_dir / "sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_sorted(
        deduplicated_lines(spark, str(data_dir / "sf0.001"))
    ) == collect_sorted(brute_force_line_dedup(texts))


def test_edge_case_rows_preserve_columns(odd):
    actual = drop_duplicate_lines(odd)
    assert actual.dtypes == odd.dtypes and actual.count() == len(EDGE_CASE_ROWS)
    changed_rows = set(map(tuple, actual.collect())) - set(map(tuple, odd.collect()))
    assert [row[:5] for row in changed_rows] == [(9, "", "en", "web", 0)]


def test_empty_input(no_documents):
    assert duplicate_line_report(no_documents).count() == 0
