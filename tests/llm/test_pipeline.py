import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    make_shared_passage_texts,
    collect_sorted,
    with_conflicting_columns,
)
from wardtally.llm.queries import near_duplicates
from wardtally.llm.remnants import drop_duplicates_and_fragments

LEAKED_TEXT = generate_text(100, 25)


def write_corpus_source(spark, source_dir, docs):
    docs.write.parquet(str(source_dir / "documents.parquet"))
    spark.createDataFrame(
        [(1, LEAKED_TEXT)], "item_id long, text string"
    ).write.parquet(str(source_dir / "benchmark.parquet"))
    return str(source_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = generate_text(101, 12)
    article = "\n".join(generate_text(seed, 30) for seed in range(200, 210))
    rewrapped = apply_random_edits(article.replace("\n", " "), 0, 3).replace(
        "a ", "a\n"
    )
    rows = [
        (20, f"{article}\n{footer}"),
        (21, f"{generate_text(103, 50)}\n{footer} again"),
        (22, rewrapped),
        (23, generate_text(104, 50).replace(" ", "### ")),
        (24, f"{generate_text(105, 50)} {LEAKED_TEXT}"),
        # Line breaks are intact, so line deduplication leaves one line each: a near-duplicate, a fragment and a text that only quotes.
        (25, article.replace(generate_text(204, 30), generate_text(106, 30))),
        (26, f"{generate_text(200, 30)}\n{generate_text(107, 19)}"),
        (27, f"{generate_text(200, 30)}\n{generate_text(108, 20)}"),
    ]
    source = write_corpus_source(
        spark,
        tmp_path,
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS + rows)),
    )
    result = corpus_pipeline.run_pipeline(spark, source).collect()
    expected = [EDGE_CASE_ROWS[index][:2] for index in (0, 2, 4, 8, 9, 10)]
    expected += [rows[0], (21, generate_text(103, 50)), (27, generate_text(108, 20))]
    assert collect_sorted((row.doc_id, row.text) for row in result) == collect_sorted(
        expected
    )
    assert all(
        row.n_tokens == len(row.token_ids) >= len(row.text.split()) for row in result
    )


def test_sample_corpus_output_has_no_near_duplicates_or_fragments(spark, sample):
    texts = dict(
        corpus_pipeline.run_pipeline(spark, sample).select("doc_id", "text").collect()
    )
    cluster_ids = [
        row.class_id
        for row in near_duplicates(spark, sample).collect()
        if row.doc_id in texts
    ]
    assert (
        len(set(cluster_ids)) == len(texts) > 600
        and min(len(text.split()) for text in texts.values()) >= 20
    )


def test_drops_duplicates_among_many_texts_sharing_a_passage(spark, tmp_path):
    docs = create_documents_df(spark, make_shared_passage_texts(60))
    deduplicated_df = corpus_pipeline.keep_one_of_each_class(
        spark, docs, write_corpus_source(spark, tmp_path, docs)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(60))


def test_drops_duplicates_that_match_only_after_line_removal(spark, tmp_path):
    # Each synthetic article appears twice: once with a header and once, slightly edited, with a footer.
    articles = [generate_text(seed, 200) for seed in range(20)]
    copies = [
        apply_random_edits(article, seed, 4) for seed, article in enumerate(articles)
    ]
    raw_texts = [f"{generate_text(98, 30)}\n{article}" for article in articles] + [
        f"{copy}\n{generate_text(99, 30)}" for copy in copies
    ]
    source = write_corpus_source(spark, tmp_path, create_documents_df(spark, raw_texts))
    deduplicated_df = corpus_pipeline.keep_one_of_each_class(
        spark, create_documents_df(spark, articles + copies), source
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(20))


def test_clustering_is_transitive_across_raw_and_cleaned_versions(spark):
    prefix = generate_text(1, 165)
    article = f"{prefix} {generate_text(2, 35)}"
    page = f"{article}\n{generate_text(3, 30)}"
    others = [f"{page} {generate_text(4, 50)}", prefix]
    deduplicated_df = drop_duplicates_and_fragments(
        create_documents_df(spark, [*others, article]),
        create_documents_df(spark, [*others, page]),
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]


def test_raw_version_is_used_only_if_it_contains_the_cleaned_text(spark):
    text = generate_text(1, 40)
    unrelated_text = generate_text(2, 400)
    docs = create_documents_df(
        spark,
        [
            (1, unrelated_text),
            (2, text),
            (3, "short but whole"),
            (4, generate_text(3, 25)),
            (None, ""),
            (5, None),
        ],
    )
    raw_docs = create_documents_df(
        spark,
        [
            (2, unrelated_text),
            (3, "short but whole"),
            (4, f"{unrelated_text}\n{generate_text(3, 25)}"),
            (5, text),
        ]
        * 2,
    )
    assert [
        row.doc_id
        for row in sorted(drop_duplicates_and_fragments(docs, raw_docs).collect())
    ] == [1, 2, 3]


def test_empty_input_preserves_schema_until_last_stage(spark, no_documents, tmp_path):
    source = write_corpus_source(spark, tmp_path, no_documents)
    results = [
        stage(spark, no_documents, source) for _, stage in corpus_pipeline.STAGES
    ]
    assert [result.count() for result in results] == [0] * 5
    assert [result.dtypes for result in results[:-1]] == [no_documents.dtypes] * 4
