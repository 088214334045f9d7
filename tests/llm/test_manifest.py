import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_sorted,
)
from wardtally.llm.id_bitmaps import with_positions
from wardtally.llm.manifest import (
    ManifestLayout,
    Manifest,
    audit_delivery,
    build_manifest,
    proof_digest,
)
from wardtally.sources.scratch import workspace


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in values
    )


def build_reference_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof: the left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        chunks = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            chunk_index, offset = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (chunks[chunk_index][:offset], chunks[chunk_index][offset + 1 :])
            )
        nodes, leaves_per_node = list(map(digest, chunks)), leaves_per_node * arity
    return nodes[0], proofs


def brute_force_manifest(rows, arity=8):
    """Sort all rows, build the Merkle trees in memory and yield each row with its leaf, subroot, root and proof."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"], leaf_of(row))
    ):
        groups[row["lang"]].append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [
        build_reference_tree(list(map(leaf_of, groups[lang])), arity) for lang in langs
    ]
    root, upper_proofs = build_reference_tree([subroot for subroot, _ in trees], arity)
    for lang, (subroot, proofs), upper_proof in zip(langs, trees, upper_proofs):
        yield from (
            (row, leaf_of(row), subroot, root, proof + upper_proof)
            for row, proof in zip(groups[lang], proofs)
        )


def assert_equals_brute_force(docs, arity=8):
    proofs = build_manifest(docs, ManifestLayout(arity=arity)).proofs().collect()
    actual = ((*row[:4], list(map(tuple, row.proof))) for row in proofs)
    assert collect_sorted(actual) == collect_sorted(
        (row.doc_id, *rest)
        for row, *rest in brute_force_manifest(docs.collect(), arity)
    )


def test_positions_match_sort_order_for_dense_sparse_extreme_and_duplicate_ids(
    spark, as_if_large
):
    rng = random.Random(0)
    ids = [*range(-70, 200), -(1 << 63), (1 << 63) - 1, *[5] * 300, 63, 64]
    ids += [
        rng.getrandbits(bits) - (1 << bits - 1)
        for bits in range(8, 65)
        for _ in range(4)
    ]
    rows = [(rng.choice("aab"), value, index) for index, value in enumerate(ids)]
    groups = [sorted(row for row in rows if row[0] == key) for key in "ab"]
    with workspace() as store:
        ids_df = store(
            spark.createDataFrame(rows, "shelf string, id long, number long"), "ids"
        )
        actual = collect_sorted(with_positions(ids_df, "shelf", ["number"], store))
    assert actual == collect_sorted(
        (*row, position, len(group))
        for group in groups
        for position, row in enumerate(group)
    )


@pytest.mark.parametrize("arity", [3, 8])
def test_subtrees_of_varying_height_match_brute_force(spark, arity):
    sizes = {
        None: 2,
        "": 1,
        "en": 130,
        "EN": 8,
        "de": 9,
        "fr": 64,
        "es": 65,
        "～": 3,
        "\U0001f600": 1,
        "z": 7,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = random.Random(1).sample(range(-500, 40_000), len(langs))
    assert_equals_brute_force(
        create_documents_df(
            spark, [(n, f"café {n}", lang) for n, lang in zip(ids, langs)]
        ),
        arity,
    )


def test_single_leaf_is_the_root(spark):
    docs = create_documents_df(spark, ["alone"])
    (row,) = (
        build_manifest(docs)
        .proofs()
        .withColumn("digest", proof_digest(F.col("proof")))
        .collect()
    )
    assert (
        row.leaf
        == row.subroot
        == row.root
        == digest(["1:0", "3:web", "2:en", "1:5", "5:alone"])
    )
    assert row.proof == [] and row.digest == digest([])


def test_saved_manifest_detects_modified_added_and_missing_rows(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 5), "ab"[doc_id % 2]) for doc_id in range(30)
    ] + [(None, "x"), (4, "twin")] * 2
    build_manifest(create_documents_df(spark, rows)).save(str(tmp_path / "manifest"))
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    # Simulate corruption: change one text and one language, add one row and drop two.
    corrupted_df = create_documents_df(
        spark, [(0, "forged", "a"), (1, rows[1][1], "a"), (99, "added"), *rows[3:-1]]
    )
    results = manifest.verify(corrupted_df).collect()
    assert len(results) == len(rows) - 1 and all(
        row.root == manifest.root for row in results
    )
    assert {row.doc_id: row.proof is None for row in results if not row.verified} == {
        0: False,
        1: False,
        99: True,
    }
    assert collect_sorted(manifest.missing_from(corrupted_df).drop("leaf")) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (4, 1),
    ]


def test_each_edge_case_row_has_its_own_leaf(odd):
    assert_equals_brute_force(odd)


def test_audit_delivery_verifies_each_edge_case_row_against_its_own_leaf(odd):
    # Simulate corruption: null texts become empty strings, and one of the texts with a duplicate id is uppercased.
    delivered_text = F.when(
        F.col("text") == EDGE_CASE_ROWS[2][1], F.upper("text")
    ).otherwise(F.coalesce("text", F.lit("")))
    audit_df = audit_delivery(
        odd.withColumn("arrived", delivered_text), {"text": "arrived"}
    )
    expected = (
        (leaf_of(row), row.text not in (None, EDGE_CASE_ROWS[2][1]))
        for row in odd.collect()
    )
    assert collect_sorted(audit_df.select("leaf", "verified")) == collect_sorted(
        expected
    )


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, no_documents):
    manifest = build_manifest(no_documents)
    assert manifest.root is None and manifest.proofs().count() == 0
    assert [
        row.verified
        for row in manifest.verify(create_documents_df(spark, ["new"])).collect()
    ] == [False]


def test_rejects_arity_below_two():
    with pytest.raises(ValueError, match="at least two"):
        ManifestLayout(arity=1)
