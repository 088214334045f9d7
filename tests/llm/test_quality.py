import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from wardtally.llm.corpus import read_corpus
from wardtally.llm.quality import (
    COUNT_COLUMNS,
    SIGNALS,
    compute_adaptive_limits,
    drop_low_quality,
    evaluate_quality,
    compute_quality_counts,
    sketch_signals,
)
from wardtally.llm.queries import quality_verdicts


def plain_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(3)
    repeated_phrase = "1 2 3 4 5 6 7 8 9 "
    texts = [
        "".join(rng.choices(["a ", "a ", "a ", "b#\n", " \r\n"], k=rng.randint(0, 70)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(0, 19),
        generate_text(0, 20),
        *(
            f"{repeated_phrase}{generate_text(0, n)} {repeated_phrase}"
            for n in (41, 42)
        ),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    actual = evaluate_quality(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert collect_sorted(row[:7] for row in actual) == collect_sorted(
        (row[0], *plain_counts(row[1] or "")) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_verdicts_match_exact_quartiles_within_sketch_error(spark, sample):
    docs = pd.read_parquet(f"{sample}/documents.parquet").set_index("doc_id")
    docs[[*COUNT_COLUMNS, "failed"]] = pd.DataFrame(
        map(plain_counts, docs.text), docs.index
    )
    docs["n_non_letters"] = [
        len(regex.findall(r"[^ \t-\r\p{L}\p{M}]", text)) for text in docs.text
    ]
    docs["n_lines"] = [
        sum(bool(line.strip()) for line in text.split("\n")) for text in docs.text
    ]
    passed = docs[~docs.failed]
    strict_mask = True
    lenient_mask = True
    for signal in SIGNALS:
        values = passed[signal.count] / passed[signal.per]
        quartiles = [
            np.quantile(values, q, method="inverted_cdf") for q in (0.25, 0.75)
        ]
        for grouped in (
            values.groupby(passed.lang),
            values.groupby([passed.lang, passed.source]),
        ):
            size = grouped.transform("size")
            group_quartiles = (
                grouped.transform(np.quantile, q, method="inverted_cdf")
                for q in (0.25, 0.75)
            )
            quartiles = [
                (size * observed + 100 * prior) / (size + 100)
                for observed, prior in zip(group_quartiles, quartiles)
            ]

        def is_within_limits(q1, q3):
            margin = 3 * np.maximum(q3 - q1, signal.least_spread)
            return values.between((q1 - margin) * signal.low_is_bad, q3 + margin)

        strict_mask &= is_within_limits(1.01 * quartiles[0], 0.99 * quartiles[1])
        lenient_mask &= is_within_limits(0.99 * quartiles[0], 1.01 * quartiles[1])
    retained_ids = {
        row.doc_id for row in quality_verdicts(spark, sample).where("kept").collect()
    }
    assert set(passed.index[strict_mask]) <= retained_ids <= set(
        passed.index[lenient_mask]
    ) and len(retained_ids) < len(passed)
    assert (strict_mask != lenient_mask).sum() <= 2


def test_limits_adapt_to_language_and_source(spark, as_if_large):
    def make_symbol_text(seed):
        return generate_text(seed, 60).replace(" ", "* ", 30)

    def make_long_word_text(seed):
        return generate_text(seed, 60, "schaft ungen heiten lichst")

    inliers = [(generate_text(n, 60), "en", "web") for n in range(2000)] + [
        (make_symbol_text(n), "en", "forum") for n in range(500)
    ]
    inliers += [(make_long_word_text(n), "de", "web") for n in range(500)]
    outliers = [
        (make_symbol_text(0), "en", "web"),
        (make_long_word_text(0), "en", "web"),
    ]
    outliers += [(make_symbol_text(0), "en", "new"), (make_symbol_text(0), None, None)]
    verdicts_df = evaluate_quality(
        create_documents_df(
            spark, [(n, *row) for n, row in enumerate(outliers + inliers)]
        )
    )
    expected = [(0, "symbols"), (1, "word_length"), (2, "symbols"), (3, "symbols")]
    assert (
        collect_sorted(verdicts_df.where("NOT kept").select("doc_id", "outliers"))
        == expected
    )


def test_merged_partial_sketches_match_full_sketch(spark):
    counts_df = compute_quality_counts(
        create_documents_df(
            spark, [generate_text(n, 30) + " #" * (n % 7) for n in range(90)]
        )
    ).cache()
    first, second = (
        sketch_signals(counts_df.where(F.col("doc_id") % 2 == parity))
        for parity in (0, 1)
    )
    assert (
        compute_adaptive_limits(first.union(second)).collect()
        == compute_adaptive_limits(sketch_signals(counts_df)).collect()
    )
    counts_df.unpersist()


def test_verdicts_match_sample_corpus_labels(spark, sample):
    labels_df = read_corpus(spark, sample, "labels")
    verdicts_df = (
        quality_verdicts(spark, sample)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    retention_rates = dict(
        verdicts_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1


def test_drop_low_quality_preserves_columns_of_edge_case_rows(odd):
    expected = [row for row in odd.collect() if len((row.text or "").split()) >= 20]
    assert collect_sorted(drop_low_quality(odd)) == collect_sorted(expected)


def test_empty_input_returns_no_rows(no_documents):
    assert evaluate_quality(no_documents).count() == 0
