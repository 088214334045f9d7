import base64
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    get_tokenizer_path,
    collect_sorted,
    with_conflicting_columns,
)
from wardtally.llm.byte_bpe import (
    SPLIT_PATTERN,
    RankCodec,
    decode_ids,
    encode_texts,
    round_trip,
)
from wardtally.llm.queries import BPE_RANKS_FILE, bpe_round_trip
from wardtally.llm.word_cache import WordCache, flatten_id_lists


def load_reference_encoding(file=BPE_RANKS_FILE):
    lines = map(bytes.split, Path(get_tokenizer_path(file)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab"),
    st.text("ab"),
)
def test_join_matches_encoding_concatenated_bytes_for_any_ranks(tokens, left, right):
    codec = RankCodec(
        {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    )
    left, right = left.encode(), right.encode()
    assert codec.join(codec.merge(left), codec.merge(right)) == codec.merge(
        left + right
    )
    assert codec.reduce(9 * (left + right)) == codec.merge(9 * (left + right))


@pytest.mark.parametrize("file", [BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, file):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS)]
    encode = load_reference_encoding(file).encode_ordinary
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    expected = collect_sorted(
        (row[0], encode(row[1] or ""), (row[1] or "").encode()) for row in rows
    )
    assert (
        collect_sorted(decode_ids(encode_texts(docs, file), file))
        == collect_sorted(round_trip(docs, file))
        == expected
    )


def test_custom_split_pattern(spark):
    assert collect_sorted(
        encode_texts(create_documents_df(spark, ["a b"]), BPE_RANKS_FILE, pattern=".")
    ) == [(0, [64, 220, 65])]


def test_split_pattern_with_capture_group_preserves_text(spark):
    assert collect_sorted(
        encode_texts(
            create_documents_df(spark, ["a b"]), BPE_RANKS_FILE, pattern=" ?(a|b)"
        )
    ) == [(0, [64, 275])]


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark):
    # An apostrophe starts a new pre-token after a letter or digit; otherwise it extends the preceding pre-token.
    texts = [
        " ".join(f"{chr(start + offset)}'s" for offset in range(0x1000))
        for start in range(0x10000, 0x20000, 0x1000)
    ]
    expected = enumerate(map(load_reference_encoding().encode_ordinary, texts))
    assert collect_sorted(
        encode_texts(create_documents_df(spark, texts), BPE_RANKS_FILE)
    ) == collect_sorted(expected)


def test_word_cache_encodes_correctly_after_eviction():
    encode = load_reference_encoding().encode_ordinary
    cache = WordCache(
        lambda words: flatten_id_lists(list(map(encode, words))), capacity=3000
    )
    for texts in [
        [""],
        EDGE_CASE_TEXTS,
        *([generate_text(seed % 7, 90), "\0", "a", "a\0"] for seed in range(20)),
    ]:
        assert cache.encode(pa.array(texts))[0].tolist() == [
            rank for text in texts for rank in encode(text)
        ]


def test_decode_handles_null_and_unknown_token_ids(spark):
    rows = [(1, None), (2, [64, 10**6]), (3, [64, None]), (4, [64, 65])]
    decoded = decode_ids(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), BPE_RANKS_FILE
    )
    assert collect_sorted(decoded.drop("token_ids")) == [
        (1, b""),
        (2, None),
        (3, None),
        (4, b"ab"),
    ]


def test_sample_corpus_digests_match_reference(spark, sample):
    encode = load_reference_encoding().encode_ordinary
    expected = []
    for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = encode(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted(bpe_round_trip(spark, sample)) == collect_sorted(expected)


def test_empty_input(no_documents):
    assert (
        decode_ids(encode_texts(no_documents, BPE_RANKS_FILE), BPE_RANKS_FILE).count()
        == 0
    )
