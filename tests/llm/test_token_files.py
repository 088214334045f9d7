import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    get_tokenizer_path,
    collect_sorted,
)
from tests.support.checks import get_query_plan
from wardtally.llm.queries import token_file_index
from wardtally.llm.token_files import (
    Layout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from wardtally.llm.vocabulary import Vocabulary

BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\u00a0\u3000\u0085\x1caZ'.1\u00e9\u0301\u8a9e",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_with_reference(texts, file=BYTE_BPE):
    encodings = Tokenizer.from_file(get_tokenizer_path(file)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("file", [BYTE_BPE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(spark, file):
    vocabulary = Vocabulary.load(spark, file)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file))

    def assert_matches_reference(texts):
        ids, lengths = vocabulary.encode(pa.array(["skipped", *texts]).slice(1))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_reference(EDGE_CASE_TEXTS)
    texts_strategy = st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
    settings(max_examples=400, deadline=None)(
        given(texts_strategy)(assert_matches_reference)
    )()


def test_tokenizer_without_word_splitting_encodes_whole_texts(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.Split("x", "isolated")
    tokenizer.save(str(tmp_path / "unsplit.json"))
    ids, _ = Vocabulary.load(spark, str(tmp_path / "unsplit.json")).encode(
        pa.array(["t h e r e"])
    )
    assert ids.tolist() == tokenizer.encode("t h e r e").ids


def test_files_contain_all_rows_sorted_by_doc_id(spark, odd, tmp_path):
    write_token_files(odd, str(tmp_path), BYTE_BPE, end_id=0, shards=4)
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = zip(
        (row[0] for row in EDGE_CASE_ROWS),
        (ids + [0] for ids in encode_with_reference(row[1] for row in EDGE_CASE_ROWS)),
    )
    assert collect_sorted(
        (row.doc_id, row.token_ids) for row in rows
    ) == collect_sorted(expected)
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.token_ids) for row in rows),
    ][:-1]
    stored_doc_ids = pa.concat_tables(
        map(pq.read_table, sorted(tmp_path.glob("tokens/*.parquet")))
    )["doc_id"].to_pylist()
    assert (
        stored_doc_ids
        == [row.doc_id for row in rows]
        == [-5, 3, 4, 6, 7, 7, 7, 8, 9, 1 << 40, None, None]
    )


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_controls_encoding_row_groups_and_page_index(
    spark, tmp_path, encoding, stored_as
):
    docs = create_documents_df(spark, [generate_text(seed, 200) for seed in range(400)])
    write_token_files(
        docs, str(tmp_path), BYTE_BPE, 0, 1, Layout(encoding, 32 << 10, 8 << 10, 16)
    )
    (footer,) = map(pq.read_metadata, tmp_path.glob("tokens/*.parquet"))
    doc_ids = footer.row_group(0).column(0)
    token_ids = footer.row_group(0).column(4)
    assert footer.num_row_groups > 2 and stored_as in token_ids.encodings
    assert doc_ids.has_column_index and token_ids.has_offset_index


def test_supports_range_reads_predicate_pushdown_and_column_pruning(spark, tmp_path):
    texts = [generate_text(seed, 30) for seed in range(60)]
    path = str(tmp_path)
    write_token_files(
        create_documents_df(spark, texts), path, BYTE_BPE, end_id=0, shards=5
    )
    token_stream = [
        token for ids in encode_with_reference(texts) for token in [*ids, 0]
    ]
    for start, stop in [
        (0, 1),
        (95, 3000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (10**9, 10**9 + 1),
        (50, 50),
    ]:
        rows = read_token_range(spark, path, start, stop).orderBy("start").collect()
        assert [token for row in rows for token in row.token_ids] == token_stream[
            start:stop
        ]
    plan = get_query_plan(
        read_token_files(spark, path).filter("doc_id = 7").select("n_tokens")
    )
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_empty_input_writes_files_with_no_rows(spark, no_documents, tmp_path):
    write_token_files(no_documents, str(tmp_path), BYTE_BPE, end_id=0)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_corpus_index_matches_reference(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    sequences = [ids + [0] for ids in encode_with_reference(table["text"].to_pylist())]
    checksums = (zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in sequences)
    expected = zip(
        table["doc_id"].to_pylist(),
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        checksums,
    )
    assert collect_sorted(token_file_index(spark, sample)) == collect_sorted(expected)
