"""Cluster exact and near duplicates, using Order MinHash for candidates and banded alignment for verification.

Texts that share a sketch of five-word shingles are candidate pairs. A pair is linked if its word-level edit similarity,
1 - distance / longer length, is at least the threshold. A cluster is a connected component of these edges.

A bucket of texts with the same sketch can hold a third of the corpus, so its pairs are never enumerated:

1. Exact duplicates are removed.
2. Each text is aligned with a central text of its buckets, which is enough to cluster a group of near duplicates.
3. In buckets that still span several clusters, the texts outside the largest cluster (the probes) are screened against
   the others in tiles, using lower bounds on edit distance. Tasks emit only the pairs that pass. A probe is aligned
   with its closest few candidates first, and with more in each pass until none is left. No pair is aligned twice.

The result is the same as aligning all candidate pairs, regardless of bucket size. The trade-off is that a bucket of
dissimilar texts, such as those that quote the same passage, is screened pairwise, distributed across tasks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardtally.llm.corpus import (
    NULL_ID_SENTINEL,
    text_digest,
    document_key,
    unique_column_name,
    sanitize_text,
)
from wardtally.llm.order_minhash import OrderMinHash
from wardtally.llm.text_matcher import TextMatcher
from wardtally.llm.token_sets import exact_threshold
from wardtally.operators.components import connected_components
from wardtally.operators.ranking import top_k
from wardtally.sources.scratch import Materializer, materialize, workspace

# The first pass clusters most texts. The rest are compared with their whole bucket, and larger tiles replicate it less.
_TILE_SIDE, _WIDENING = 96, 8
_FIRST_BANDS = 2
_FIRST_PARTNERS = 8
_GROWTH = 512
_LANE_PARTNERS = 16


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the smallest id in its cluster) and `is_duplicate` flag.

    Case and punctuation are ignored, and `threshold` is inclusive. Texts without words match only identical texts,
    and null is treated as empty. Long texts are not truncated. Rows with the same id and text count as one document
    and get the same result. If different texts share a cluster's smallest id, a hash decides which one is not a
    duplicate. Null ids sort last, and a cluster with only null ids has a null `class_id`. Other columns are ignored,
    and empty input gives an empty result.
    """
    keyed_docs = docs.select(
        "doc_id",
        document_key(docs).alias("document"),
        text_digest(sanitize_text(docs)).alias("digest"),
    )
    return keyed_docs.join(
        find_cluster_representatives(_deduplicate_texts(docs), threshold, minhash),
        "digest",
    ).select(
        "doc_id",
        F.nullif(F.col("leader.rank"), F.lit(NULL_ID_SENTINEL)).alias("class_id"),
        (F.col("document") != F.col("leader")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row of each cluster's representative document, preserving all columns."""
    representatives = find_cluster_representatives(
        _deduplicate_texts(docs), threshold, minhash
    )
    return select_one_row_per_key(
        docs, representatives.filter("leads").select("leader")
    )


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row, with all columns, for each `document_key` in the single-column DataFrame `keys`."""
    key_column = unique_column_name(docs, "document")
    deduplicated = docs.withColumn(key_column, document_key(docs)).dropDuplicates(
        [key_column]
    )
    return deduplicated.join(keys.toDF(key_column), key_column, "left_semi").drop(
        key_column
    )


def find_cluster_representatives(
    distinct_texts: DataFrame,
    threshold: float = 0.8,
    minhash: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Map each text's `digest` to its cluster's minimum `first` (`leader`), flagging representatives with `leads`."""
    matcher = TextMatcher(minhash, exact_threshold(threshold))
    with workspace() as store:
        texts = store(
            matcher.sketched(distinct_texts).withColumn(
                "node", F.monotonically_increasing_id()
            ),
            "texts",
        )
        clusters = _find_duplicate_clusters(texts, matcher, store)
        members = store(
            _assign_components(texts.select("node", "digest", "first"), clusters),
            "class-members",
        )
        representatives = store(
            members.groupBy("component").agg(F.min("first").alias("leader")),
            "class-leaders",
        )
        is_representative = (F.col("first") == F.col("leader")).alias("leads")
        return materialize(
            members.join(representatives, "component").select(
                "digest", "leader", is_representative
            ),
            "classes",
        )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    by_digest = docs.groupBy(text_digest(sanitize_text(docs)).alias("digest"))
    return by_digest.agg(
        F.min(document_key(docs)).alias("first"),
        F.first(sanitize_text(docs)).alias("text"),
    )


def _find_duplicate_clusters(
    texts: DataFrame, matcher: TextMatcher, store: Materializer
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    members = _get_shared_bucket_members(texts, store)
    texts = store(
        matcher.outlined(
            texts.join(members.select("node").distinct(), "node", "left_semi")
        ),
        "candidates",
    )
    centres = store(members.groupBy("key").agg(_most_central_node()), "centres")
    by_node_and_centre = (
        members.join(centres, "key")
        .filter("node != centre.node")
        .repartition("node")
        .groupBy("node", "centre")
    )
    # A centre outranks the texts paired with it in centrality, so no pair is generated in both directions.
    pairs = (
        by_node_and_centre.count()
        .groupBy("node")
        .agg(F.max(F.struct("count", "centre"))["centre"]["node"])
        .toDF("a", "b")
    )
    alignments = [store(matcher.aligned(pairs, texts, busier="b"), "alignments")]
    clusters = connected_components(alignments[0].filter("linked"))

    members, pending_nodes, budget = (
        members.withColumn("has_met_all", F.lit(False)),
        members.select("node").limit(0),
        1,
    )
    while True:
        members = _filter_multi_cluster_buckets(
            store(_get_pending_members(members, clusters, pending_nodes), "entries"),
            store,
        )
        if members.isEmpty():
            return clusters
        pairs, pending_nodes = _generate_candidate_pairs(
            members, texts, reduce(DataFrame.union, alignments), budget, matcher, store
        )
        alignments.append(
            store(
                matcher.aligned(pairs, texts, busier="b" if budget == 1 else "a"),
                "alignments",
            )
        )
        clusters = _merged(clusters, alignments[-1].filter("linked"), store)
        is_screened = _is_fully_screened(budget)
        if pending_nodes.union(members.filter(~is_screened).select("node")).isEmpty():
            return clusters
        members = members.withColumn(
            "has_met_all", is_screened & (F.col("component") != F.col("largest"))
        )
        budget *= _GROWTH


def _get_shared_bucket_members(texts: DataFrame, store: Materializer) -> DataFrame:
    """Return a row for each `node` and shared bucket `key`, with the node's `centrality`.

    Texts with the same `first` are versions of one document. If they share buckets only with each other they are
    excluded, since that document represents them whether or not they are linked.
    """
    entries = texts.select(
        "node", F.xxhash64("first").alias("owner"), F.explode("sketches").alias("key")
    )
    has_multiple_docs = (F.min("owner") != F.max("owner")).alias("has_others")
    buckets = entries.groupBy("key").agg(F.count("*").alias("crowd"), has_multiple_docs)
    shared_buckets = store(buckets.filter("crowd > 1"), "shared-sketches")
    doc_window = Window.partitionBy("owner")
    members = entries.join(shared_buckets, "key").withColumns(
        {
            "centrality": F.sum("crowd").over(doc_window),
            "meets_others": F.max("has_others").over(doc_window),
        }
    )
    return store(
        members.filter("meets_others").select("key", "node", "centrality"), "members"
    )


def _max_bands(budget: int) -> int:
    return _FIRST_BANDS * budget


def _tile_size(budget: int) -> int:
    return _TILE_SIDE * min(budget, _WIDENING)


def _is_fully_screened(budget: int) -> Column:
    return F.col("seekers") <= _max_bands(budget) * _tile_size(budget)


def _most_central_node() -> Column:
    return F.max(F.struct("centrality", "node")).alias("centre")


def _assign_components(
    df: DataFrame,
    clusters: DataFrame,
    node_column: str = "node",
    component_column: str = "component",
) -> DataFrame:
    return df.join(
        clusters.toDF(node_column, component_column), node_column, "left"
    ).withColumn(component_column, F.coalesce(component_column, node_column))


def _merged(
    clusters: DataFrame, new_edges: DataFrame, store: Materializer
) -> DataFrame:
    """Merge the clusters connected by `new_edges`, contracting only those edges between their endpoints' clusters."""
    if new_edges.isEmpty():
        return clusters
    cluster_edges = _assign_components(
        _assign_components(new_edges, clusters, "a", "from"), clusters, "b", "to"
    ).select("from", "to")
    merged_components = connected_components(cluster_edges.toDF("a", "b"))
    reassigned = _assign_components(
        clusters, merged_components, "component", "united"
    ).select("node", F.col("united").alias("component"))
    return store(
        reassigned.union(merged_components.join(clusters, "node", "left_anti")),
        "classes",
    )


def _get_pending_members(
    members: DataFrame, clusters: DataFrame, pending_nodes: DataFrame
) -> DataFrame:
    """Return bucket members with their current cluster, excluding those with no candidates left in the bucket."""
    updates = clusters.unionByName(
        pending_nodes.withColumn("is_unfinished", F.lit(True)), allowMissingColumns=True
    )
    node_states = updates.groupBy("node").agg(
        F.max("component"), F.max("is_unfinished")
    )
    joined = members.drop("component").join(
        node_states.toDF("node", "component", "is_unfinished"), "node", "left"
    )
    pending_members = joined.filter(~F.col("has_met_all") | F.col("is_unfinished"))
    return pending_members.select(
        "key", "node", F.coalesce("component", "node").alias("component")
    )


def _filter_multi_cluster_buckets(entries: DataFrame, store: Materializer) -> DataFrame:
    """Keep entries of multi-cluster buckets, adding size (`crowd`), `largest` cluster and probe count (`seekers`)."""
    buckets = (
        entries.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.sum("count").alias("crowd"),
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("seekers"),
        )
    )
    return store(
        entries.join(store(buckets.filter("seekers > 0"), "mixed-buckets"), "key"),
        "members",
    )


def _generate_candidate_pairs(
    members: DataFrame,
    texts: DataFrame,
    aligned_pairs: DataFrame,
    budget: int,
    matcher: TextMatcher,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return pairs not yet aligned, up to a limit that grows with `budget`, and the probes with candidates left."""
    max_candidates = _FIRST_PARTNERS * budget
    limit_per_salt = min(budget, _LANE_PARTNERS)
    screened = matcher.screened(
        _build_tiles(members.join(texts.select("node", "outline"), "node"), budget),
        max_candidates,
    )
    symmetric_pairs = aligned_pairs.select(
        F.inline(F.array(F.struct("a", "b"), F.expr("struct(b AS a, a AS b)")))
    )
    pending_pairs = (
        screened.unionByName(symmetric_pairs, allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(F.min("distance"), F.max("has_more"), F.max(F.isnull("distance")))
        .toDF("a", "b", "distance", "has_more", "is_tried")
        .filter("has_more OR NOT is_tried")
    )
    # Salt the ranking key so that a text with many candidates does not send them all to one task.
    salt = F.pmod(F.xxhash64("b"), max_candidates // limit_per_salt)
    sort_order = [F.col("is_tried"), F.col("distance"), F.col("b")]
    ranked = store(
        top_k(
            pending_pairs.withColumn("lane", salt),
            ["a", "lane"],
            sort_order,
            limit_per_salt + 1,
            "place",
        ),
        "pairs",
    )
    is_within_limit = F.col("place") <= limit_per_salt
    by_unordered_pair = ranked.filter(is_within_limit & ~F.col("is_tried")).groupBy(
        F.least("a", "b"), F.greatest("a", "b")
    )
    pairs = by_unordered_pair.agg(F.min("a").alias("a"), F.max("b").alias("b")).select(
        "a", "b"
    )
    return pairs, ranked.filter(F.col("has_more") | ~is_within_limit).select(
        F.col("a").alias("node")
    )


def _build_tiles(members: DataFrame, budget: int) -> DataFrame:
    """Partition a bucket's texts into blocks and its probes into bands, and pair them up as far as `budget` allows.

    Each block is collected into one row before it is replicated to its tiles, as are the probes among its texts. Each
    entry lists its `earlier` buckets: for a candidate, all that contain it; for a probe, those it screens in full.
    Of the buckets that only a later pass can fully screen, a text probes two for now, which links most near duplicates.
    """

    def collect_entries(is_probe: bool, condition: Column) -> Column:
        earlier_keys = F.filter(
            "sought" if is_probe else "held", lambda key: key < F.col("key")
        ).alias("earlier")
        entry = F.struct(
            F.lit(is_probe).alias("seeks"), "node", "component", "outline", earlier_keys
        )
        return F.collect_list(F.when(condition, entry))

    def make_tile(block_id: Column, band_id: Column, is_probe: bool) -> Column:
        return F.struct(
            F.array(block_id, band_id).alias("tile"), F.lit(is_probe).alias("seeks")
        )

    def make_probe_tiles(offset: Column) -> Column:
        target_blocks = F.sequence(
            F.pmod(block - offset, num_bands), num_blocks - 1, num_bands
        )
        return F.transform(
            target_blocks,
            lambda target_block: make_tile(target_block, block % num_bands, True),
        )

    block, num_blocks, num_bands = map(F.col, ("block", "blocks", "bands"))
    tile_size = _tile_size(budget)
    is_full_probe = F.expr("component != largest") & _is_fully_screened(budget)
    key_aggs = {
        "held": F.collect_list("key"),
        "sought": F.collect_list(F.when(is_full_probe, F.col("key"))),
    }
    deferred_key = F.when(F.expr("component != largest") & ~is_full_probe, F.col("key"))
    key_aggs |= {"lowest": F.min(deferred_key), "highest": F.max(deferred_key)}
    should_probe = is_full_probe | F.expr("key IN (lowest, highest)")
    packed_blocks = (
        members.withColumns(
            {
                name: agg.over(Window.partitionBy("node"))
                for name, agg in key_aggs.items()
            }
        )
        .withColumn("blocks", F.ceil(F.col("crowd") / tile_size))
        .withColumns(
            {
                "bands": F.ceil(F.col("seekers") / tile_size),
                "block": F.pmod(F.hash("node", "key"), num_blocks),
            }
        )
        .repartition("key", block)
        .groupBy("key", block, num_blocks, num_bands)
        .agg(
            collect_entries(False, F.lit(True)).alias("offers"),
            collect_entries(True, should_probe).alias("seekers"),
        )
    )
    offsets = F.sequence(F.lit(0), F.least(num_bands, F.lit(_max_bands(budget))) - 1)
    candidate_tiles = F.transform(
        offsets, lambda offset: make_tile(block, (block + offset) % num_bands, False)
    )
    probe_tiles = F.when(
        F.size("seekers") > 0, F.flatten(F.transform(offsets, make_probe_tiles))
    ).otherwise(F.array())
    payload = (
        F.when(F.col("seeks"), F.col("seekers"))
        .otherwise(F.col("offers"))
        .alias("pack")
    )
    replicated = packed_blocks.select(
        "*", F.inline(F.concat(candidate_tiles, probe_tiles))
    ).select("key", "tile", "seeks", payload)
    entries = F.flatten(
        F.sort_array(F.collect_list(F.struct("seeks", "pack")))["pack"]
    ).alias("entries")
    return replicated.repartition("key", "tile").groupBy("key", "tile").agg(entries)
