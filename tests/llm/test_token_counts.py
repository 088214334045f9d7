import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    create_documents_df,
    get_tokenizer_path,
    collect_sorted,
    with_conflicting_columns,
)
from wardtally.llm.queries import token_counts
from wardtally.llm.token_counts import count_tokens

WORD_BPE = "word_bpe_49k.json"


def load_reference_counter(file):
    if file.endswith(".model"):
        model = SentencePieceProcessor(model_file=get_tokenizer_path(file))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("file", [WORD_BPE, "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_match_reference_tokenizer(spark, as_if_large, file):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS)]
    reference_counter = load_reference_counter(file)
    expected = [
        (row[0], len((row[1] or "").encode()), reference_counter(row[1] or ""))
        for row in rows
    ]
    assert collect_sorted(
        count_tokens(with_conflicting_columns(create_documents_df(spark, rows)), file)
    ) == collect_sorted(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def run_and_get_cache_size(texts, file=WORD_BPE):
        assert count_tokens(
            create_documents_df(spark, texts), file, str(tmp_path)
        ).count() == len(texts)
        return spark.read.parquet(str(tmp_path)).count()

    assert run_and_get_cache_size(["one two", "one two", "one \n two", "three"]) == 2
    assert run_and_get_cache_size(["three", "one\ttwo"]) == 2
    assert run_and_get_cache_size(["three", "four"]) == 3
    assert run_and_get_cache_size(["one two", "one \n two"], "byte_bpe_50k.json") == 5


def test_cached_counts_are_reused_and_deduplicated(spark, tmp_path):
    docs = create_documents_df(spark, ["one two"])
    count_tokens(docs, WORD_BPE, str(tmp_path / "real"))
    # Cache a deliberately wrong count to show that the text is not encoded again.
    fake_cache_df = spark.read.parquet(str(tmp_path / "real")).selectExpr(
        "digest", "99L AS n_tokens", "tokenizer"
    )
    fake_cache_df.union(fake_cache_df).write.partitionBy("tokenizer").parquet(
        str(tmp_path / "forged")
    )
    assert collect_sorted(count_tokens(docs, WORD_BPE, str(tmp_path / "forged"))) == [
        (0, 7, 99)
    ]


def test_token_limit_is_inclusive(spark, tmp_path):
    create_documents_df(spark, ["a " * 2048, "a " * 2049]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted(token_counts(spark, str(tmp_path))) == [
        (0, 4096, 2048, False),
        (1, 4098, 2049, True),
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert count_tokens(no_documents, WORD_BPE).count() == 0
