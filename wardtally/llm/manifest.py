"""Build a Merkle manifest: a root digest that commits to a whole dataset, and a short inclusion proof per row.

Every row is a leaf. A group's leaves are ordered by `doc_id`, and each run of `arity` sibling nodes is hashed into a
parent node, level by level, until only the group's subroot remains. The subroots, ordered by group, are combined into
the root in the same way. Digests are SHA-256 in lower-case hexadecimal, and parents hash that hex text.

Leaf positions come from a rank query (see `id_bitmaps`). A position determines a node's parent and its index among
its siblings, so each level takes one aggregation and large groups cause no skew. Proofs are propagated top-down and
attached to the rows in a single join. Texts are read once and never shuffled.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.llm.corpus import NULL_ID_SENTINEL
from wardtally.llm.id_bitmaps import with_positions
from wardtally.operators.skew import skew_join
from wardtally.operators.timeline import Timeline
from wardtally.sources.files import Folder, join
from wardtally.sources.scratch import Materializer, materialize, workspace

_PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"
_TABLES = ("leaves", "nodes", "subroots")
_HEADER_FILE = "manifest.json"


@dataclass(frozen=True)
class ManifestLayout:
    """The `fields` hashed into each leaf, the `group` column (one tree per value), and the branching factor `arity`."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2:
            raise ValueError(f"A run must hold at least two nodes, not {self.arity}")


@dataclass(frozen=True)
class Manifest:
    """A Merkle `root` (None for an empty dataset), its materialized trees, and the `height` of the tallest tree."""

    layout: ManifestLayout
    root: str | None
    height: int
    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame

    def proofs(self) -> DataFrame:
        """Return each leaf's `doc_id`, `leaf`, `subroot`, `root` and `proof`.

        A proof has one step per level up to the root, holding the sibling digests `left` and `right` of the path.
        """
        return self._proven(self.leaves).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of a copy, returning the `proofs` columns, the recomputed `folded_root` and `verified`.

        Each row is checked against the first leaf with the same hash, falling back to the first with the same id.
        Unmatched rows have no proof and fail verification.
        """
        claims_df = materialize(
            docs.select(
                _doc_id_column(docs),
                _leaf_hash(docs, self.layout.fields).alias("claimed"),
            ),
            "claims",
        )
        first_leaf = F.min(F.struct("tree", "position", "leaf"))
        hash_lookup_df = self.leaves.groupBy(F.col("leaf").alias("claimed")).agg(
            first_leaf.alias("equal")
        )
        id_lookup_df = self.leaves.groupBy("doc_id").agg(first_leaf.alias("namesake"))
        matched_df = skew_join(
            skew_join(claims_df, hash_lookup_df, ["claimed"], "left"),
            id_lookup_df,
            ["doc_id"],
            "left",
            like=claims_df,
        )
        return self._checked(
            matched_df.select(
                "doc_id", "claimed", F.inline(F.array(F.coalesce("equal", "namesake")))
            )
        )

    def missing_from(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `leaf` of rows missing or modified in `docs`, with the number of missing `copies`."""
        actual_df = docs.select(
            _doc_id_column(docs), _leaf_hash(docs, self.layout.fields), F.lit(-1)
        )
        deltas_df = self.leaves.select(
            "doc_id", "leaf", F.lit(1).alias("copies")
        ).union(actual_df)
        return (
            deltas_df.groupBy("doc_id", "leaf")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 0")
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The header is written last, so a partial write cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(join(path, name))
        header = {
            "layout": asdict(self.layout),
            "root": self.root,
            "height": self.height,
        }
        Folder(self.leaves.sparkSession, path).create_text(
            _HEADER_FILE, json.dumps(header)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by `save`. Check its `root` against a trusted source before relying on it."""
        header = json.loads(Folder(spark, path).read_text(_HEADER_FILE))
        tables = (spark.read.parquet(join(path, name)) for name in _TABLES)
        return cls(
            ManifestLayout(**header["layout"]),
            header["root"],
            header["height"],
            *tables,
        )

    def _proven(self, leaves_df: DataFrame) -> DataFrame:
        proofs_df = _with_proofs(
            leaves_df, self.nodes, self.subroots, self.height, self.layout.arity
        )
        return proofs_df.withColumn("root", F.lit(self.root).cast("string"))

    def _checked(self, claims_df: DataFrame) -> DataFrame:
        computed_root = compute_root_from_proof(F.col("claimed"), F.col("proof")).alias(
            "folded_root"
        )
        result_df = self._proven(claims_df).select(
            "doc_id", "leaf", "subroot", "root", "proof", computed_root
        )
        return result_df.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Build a manifest over all rows of `docs`.

    A leaf is the digest of a row's fields, each serialized as its UTF-8 length, a colon and its value, or as a dash if
    null. Null and empty values therefore hash differently, and long texts are hashed in full. The null group sorts
    first, then the others in byte order. Duplicate rows each get their own leaf. Rows with the same id are ordered by
    leaf hash, and null ids sort last. Other columns are ignored, and empty input has no leaves and no root.
    """
    return _build_manifest(docs, layout)


def audit_delivery(
    docs: DataFrame,
    received_cols: Mapping[str, str],
    layout: ManifestLayout = ManifestLayout(),
) -> DataFrame:
    """Verify rows as in `Manifest.verify`, in a single scan of a table with both sent and received values.

    The manifest is built from the sent values. `received_cols` maps each field that may have changed to the column
    holding its received value. Each row is checked against its own leaf, regardless of its id.
    """
    received_hash = _leaf_hash(
        docs, (received_cols.get(field, field) for field in layout.fields)
    )
    manifest = _build_manifest(docs, layout, received_hash.alias("claimed"))
    return manifest._checked(manifest.leaves)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat_ws("", step["left"], node, step["right"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered by level and then from left to right."""
    return F.sha2(
        F.concat_ws(
            "",
            F.transform(
                proof, lambda step: F.concat_ws("", step["left"], step["right"])
            ),
        ),
        256,
    )


def _doc_id_column(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("long").alias("doc_id")


def _serialize_field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
    )


def _leaf_hash(docs: DataFrame, fields: Iterable[str]) -> Column:
    return F.sha2(F.concat(*(_serialize_field(docs[field]) for field in fields)), 256)


def _build_manifest(
    docs: DataFrame, layout: ManifestLayout, *passthrough_cols: Column
) -> Manifest:
    # The tree key is never null and preserves the sort order of the groups.
    tree_key = F.coalesce(
        F.concat(F.lit("="), docs[layout.group].cast("string")), F.lit("")
    ).alias("tree")
    hashed_df = docs.select(
        _doc_id_column(docs),
        tree_key,
        _leaf_hash(docs, layout.fields).alias("leaf"),
        *passthrough_cols,
    )
    hashed_df = hashed_df.withColumns(
        {
            "id": F.coalesce("doc_id", F.lit(NULL_ID_SENTINEL)),
            "row": F.monotonically_increasing_id(),
        }
    )
    with workspace() as store:
        ranked_df = with_positions(
            store(hashed_df, "leaf-digests"), "tree", ["leaf", "row"], store
        )
        leaves_df = materialize(ranked_df.drop("id", "row"), "leaves")
        nodes_df, height = _build_tree_levels(
            leaves_df.withColumnRenamed("leaf", "digest"), layout.arity, materialize
        )
        group_roots_df = nodes_df.filter("width = 1").select(
            F.col("tree").alias("group"), F.col("level").alias("top"), "digest"
        )
        root, subroots_df = _build_root_tree(
            store(group_roots_df, "subroots"), layout.arity, store
        )
    return Manifest(
        layout, root, height, leaves_df, nodes_df.filter("level > 0"), subroots_df
    )


def _build_root_tree(
    subroots_df: DataFrame, arity: int, store: Materializer
) -> tuple[str | None, DataFrame]:
    """Build the top-level tree with the subroots as leaves. Return the root, and each subroot with its proof."""
    ranked_df = (
        Timeline.of(subroots_df, [], ["group"]).running_total(nth=F.lit(1)).rows()
    )
    position_cols = {
        "tree": F.lit(""),
        "position": F.col("nth") - 1,
        "width": F.lit(subroots_df.count()).cast("long"),
    }
    subroots_df = store(ranked_df.withColumns(position_cols), "ordered-subroots")
    nodes_df, height = _build_tree_levels(subroots_df, arity, store)
    empty_proof = F.array().cast(_PROOF_TYPE).alias("proof")
    root_df = nodes_df.filter(F.col("level") == height).select(
        "tree", "level", F.col("digest").alias("subroot"), empty_proof
    )
    proofs_df = _with_proofs(subroots_df, nodes_df, root_df, height, arity).select(
        "group", "top", "digest", "proof"
    )
    return next((row.subroot for row in root_df.collect()), None), materialize(
        proofs_df.toDF(*root_df.columns), "subroots"
    )


def _build_tree_levels(
    leaves_df: DataFrame, arity: int, store: Materializer
) -> tuple[DataFrame, int]:
    """Return the nodes of all trees, each with its `level` and child digests in `slots`, and the highest level."""
    levels = [
        leaves_df.select(
            "tree",
            "position",
            "width",
            F.lit(None).cast("array<string>").alias("slots"),
            "digest",
        )
    ]
    max_width = leaves_df.agg(F.max("width")).first()[0] or 0
    while max_width > 1:
        parent_position = F.expr(f"position div {arity}")
        parent_width = F.expr(f"(width + {arity - 1}) div {arity}")
        digests_by_slot = F.map_from_entries(
            F.collect_list(F.struct((F.col("position") % arity).cast("int"), "digest"))
        )
        parents_df = (
            levels[-1]
            .filter("width > 1")
            .groupBy(
                "tree", parent_position.alias("position"), parent_width.alias("width")
            )
            .agg(digests_by_slot.alias("slots"))
            .withColumn(
                "slots",
                F.transform(F.map_keys("slots"), lambda _, slot: F.col("slots")[slot]),
            )
            .withColumn("digest", F.sha2(F.concat_ws("", "slots"), 256))
        )
        levels.append(store(parents_df, "tree-level"))
        max_width = -(-max_width // arity)
    numbered_levels = (
        nodes_df.withColumn("level", F.lit(level))
        for level, nodes_df in enumerate(levels)
    )
    return reduce(DataFrame.union, numbered_levels), len(levels) - 1


def _with_proofs(
    leaves_df: DataFrame,
    nodes_df: DataFrame,
    subroots_df: DataFrame,
    height: int,
    arity: int,
) -> DataFrame:
    """Add the `subroot` and `proof` of each leaf, identified by its `tree` and `position`."""

    def propagate_proofs(parents_df: DataFrame, children_df: DataFrame) -> DataFrame:
        slot = (F.col("position") % arity).cast("int")
        siblings = F.col("siblings")
        step = F.struct(
            F.slice(siblings, 1, slot).alias("left"),
            F.slice(siblings, slot + 2, arity).alias("right"),
        )
        proof = F.when(siblings.isNull(), F.col("proof")).otherwise(
            F.array_prepend("proof", step)
        )
        joined_df = children_df.withColumn("run", F.expr(f"position div {arity}")).join(
            parents_df, ["tree", "run"], "left"
        )
        return joined_df.select(*children_df.columns, "subroot", proof.alias("proof"))

    def build_subroot_parents(level: int) -> DataFrame:
        """Build placeholder parents to supply the proofs of subroots, which have no parent in their own tree."""
        placeholder_cols = F.lit(0).cast("long").alias("run"), F.lit(None).cast(
            "array<string>"
        ).alias("siblings")
        return subroots_df.filter(F.col("level") == level).select(
            "tree", *placeholder_cols, "subroot", "proof"
        )

    parents_df = build_subroot_parents(height)
    for level in range(height, 0, -1):
        level_df = nodes_df.filter(F.col("level") == level).select(
            "tree", "position", "slots"
        )
        parents_df = build_subroot_parents(level - 1).union(
            propagate_proofs(parents_df, level_df)
        )
    return propagate_proofs(parents_df, leaves_df)
