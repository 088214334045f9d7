from tests.llm.support import collect_sorted
from wardtally.llm.corpus import document_key, exclude_documents
from wardtally.sources.scratch import materialize


def materialize_document_keys(docs):
    return materialize(docs.select(document_key(docs).alias("document")), "keys")


def test_exclude_documents_drops_all_copies_and_preserves_columns(odd):
    is_excluded = odd["doc_id"].isNull() | (odd["doc_id"] == 7)
    actual = exclude_documents(odd, materialize_document_keys(odd.filter(is_excluded)))
    assert actual.dtypes == odd.dtypes and collect_sorted(actual) == collect_sorted(
        odd.filter(~is_excluded)
    )


def test_sort_merge_join_hashes_each_text_once(odd, as_if_large, capsys):
    docs = materialize(odd.select("doc_id", "text"), "documents")
    exclude_documents(docs, materialize_document_keys(docs)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and plan.count("xxhash64") == 1
