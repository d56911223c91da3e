"""Near-duplicate detection using an exact Jaccard join with adaptive prefix filtering.

Word shingles are sorted by ascending document frequency. If two sets must share ``o`` shingles,
their first ``m`` shared shingles lie within the first ``size - o + m`` of each set. The standard
prefix filter uses ``m = 1``. Here each document extends its prefix to minimize its estimated cost,
and its candidates must match ``m`` prefix shingles (Wang, Li and Feng, "Can We Beat the Prefix
Filtering?", 2012).

Pairs within a duplicate cluster are never fully enumerated. Identical sets collapse into one node.
Each node first probes only the most central set containing each prefix shingle, which connects a
cluster of any size in linear time. A second pass then covers every pair that still spans two
components, so no connection is missed.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.frames import make_struct
from tillbook.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    row_sums,
    sizes_to_row_indices,
)
from tillbook.llm.corpus import KEY, NO_ID, Corpus, key_hash, anti_join_keys
from tillbook.llm.shingles import (
    SharedShingles,
    find_shared_shingles,
    build_shingle_sets,
)
from tillbook.llm.tasks import arrow_schema, store_step
from tillbook.operators.graphs import connected_components

PREFIXED = "node long, size long, centrality double, shingles array<long>"
# Approximate per-shingle cost of verifying a pair, relative to reading one posting.
VERIFICATION_COST = 0.1
POSTINGS_PER_BLOCK = 256


@dataclass(frozen=True)
class Similarity:
    """Match documents with at least ``percent`` Jaccard similarity on ``width``-word shingles.

    ``max_matches`` limits how far a prefix is extended. It affects performance, never the result.
    """

    width: int = 5
    percent: int = 80
    max_matches: int = 8

    def __post_init__(self) -> None:
        if self.width < 1 or self.max_matches < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"Not a usable similarity: {self}")


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row to a cluster of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``n_members`` and ``is_first``.
    ``component_id`` is the smallest id in the connected component, and ``is_first`` flags that
    document. Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by
    64-bit hash. A text shorter than the shingle width is one shingle; long texts are not truncated.

    A null text or one without words matches nothing. Rows with the same id and text count as one
    member and get the same result; rows that share only an id are separate documents. Null ids sort
    last, so ``component_id`` is null only if no member has an id. Other columns are ignored, and
    empty input produces empty output.
    """
    corpus = Corpus(docs)
    return (
        corpus.select("doc_id")
        .join(_cluster_documents(corpus, similarity), KEY)
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.nullif("first.key", F.lit(NO_ID)).alias("component_id"),
            "n_members",
            _is_representative().alias("is_first"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep only the first row of each ``near_duplicate_groups`` cluster, preserving all columns."""
    corpus = Corpus(docs)
    duplicates = _cluster_documents(corpus, similarity).where(~_is_representative())
    return anti_join_keys(corpus.once(corpus.rows()), duplicates.select(KEY))


def choose_prefix_matches(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the number of prefix ``matches`` with the lowest estimated cost for each ``node``.

    The estimate assumes candidates of the same size as the node. Requiring ``m`` matches reads, for
    each shingle in its ``m``-prefix, the other sets that have it in theirs. Each candidate accounts
    for ``m`` of these postings, which bounds the number of verifications.
    """
    choices = range(1, similarity.max_matches + 1)
    size = F.col("size")
    in_prefix = {
        m: _meets_threshold(F.col("remaining") + m - 1, size, size, similarity)
        for m in choices
    }
    list_lengths = postings.groupBy("shingle").agg(
        *[F.count_if(in_prefix[m]).alias(f"list_{m}") for m in choices]
    )
    scan_cost = {
        m: F.sum(F.when(in_prefix[m], F.col(f"list_{m}") - 1).otherwise(0))
        for m in choices
    }
    costs, candidates = [], scan_cost[1]
    for m in choices:
        candidates = F.least(candidates, F.floor(scan_cost[m] / m))
        costs.append(
            make_struct(
                cost=scan_cost[m] + candidates * size * VERIFICATION_COST, m=F.lit(m)
            )
        )
    optimal_matches = F.least(
        F.array_min(F.array(*costs))["m"], _min_overlap(similarity)
    )
    with_lengths = postings.join(store_step(list_lengths, "list-lengths"), "shingle")
    return (
        with_lengths.groupBy("node", size)
        .agg(optimal_matches.alias("matches"))
        .drop("size")
    )


def _cluster_documents(corpus: Corpus, similarity: Similarity) -> DataFrame:
    """Return each document's key and ``size``, with its cluster's ``first`` and ``n_members``."""
    shingle_sets = build_shingle_sets(corpus, similarity.width)
    doc_key = F.struct(*KEY)
    distinct_sets = store_step(
        shingle_sets.where(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min("node"), F.min(doc_key), F.count("*"))
        .toDF("digest", "size", "node", "first", "copies"),
        "distinct-sets",
    )
    shared = find_shared_shingles(corpus, shingle_sets, similarity.width)
    prefixed = store_step(
        _build_prefix_sets(shared, distinct_sets, similarity.percent), "prefixed-sets"
    )
    with_roots = store_step(
        _with_root(distinct_sets, _find_components(prefixed, similarity)), "rooted-sets"
    )
    components = store_step(
        with_roots.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("copies").alias("members")
        ),
        "components",
    )
    labels = with_roots.select("digest", "size", "root").join(components, "root")
    return shingle_sets.join(labels, ["digest", "size"], "left").select(
        *KEY,
        "size",
        F.coalesce("first", doc_key).alias("first"),
        F.coalesce("members", F.lit(1)).alias("n_members"),
    )


def _build_prefix_sets(
    shared: SharedShingles, distinct_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the sets that can reach the threshold, with their shared ``shingles`` rarest first.

    Shingles found only in a set's exact duplicates are dropped: they would sort first and match
    nothing.
    """
    shuffle = shared.parcels
    output_schema = arrow_schema(PREFIXED)

    def sort_shingles(blocks: pa.Table, sets: pa.Table) -> pa.Table:
        nodes, sizes, copies = [
            sets[name].to_numpy() for name in ("node", "size", "copies")
        ]
        *keys, shingles, doc_freqs, is_estimate = shuffle.unpack(blocks)
        set_indices = pd.Index(nodes).get_indexer(key_hash(keys))
        selected = np.flatnonzero(set_indices >= 0)
        selected = selected[
            (doc_freqs[selected] > copies[set_indices[selected]])
            | (is_estimate[selected] > 0)
        ]
        counts = np.bincount(set_indices[selected], minlength=len(nodes))
        min_overlap = -(-sizes * percent // 100)
        can_match = counts >= min_overlap
        selected = selected[can_match[set_indices[selected]]]
        selected = selected[
            np.lexsort((shingles[selected], doc_freqs[selected], set_indices[selected]))
        ]
        offsets = sizes_to_offsets(counts[can_match])
        columns = {
            "node": nodes[can_match],
            "size": sizes[can_match],
            "centrality": _centrality(
                doc_freqs[selected], offsets, sizes[can_match], min_overlap[can_match]
            ),
            "shingles": to_list_array(shingles[selected], offsets),
        }
        return pa.table(columns, schema=output_schema)

    bucketed_sets = distinct_sets.select(
        F.pmod("node", F.lit(shuffle.buckets)).alias("bucket"), "node", "size", "copies"
    )
    cogrouped = shared.sent.groupBy("bucket").cogroup(bucketed_sets.groupBy("bucket"))
    return cogrouped.applyInArrow(sort_shingles, PREFIXED)


def _centrality(
    doc_freqs: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    min_overlap: np.ndarray,
) -> np.ndarray:
    """Score each set by the mean log document frequency of its rarest shingles.

    An original scores higher than its edited copies.
    """
    in_prefix = (
        np.arange(len(doc_freqs))
        <= (offsets[1:] - min_overlap)[sizes_to_row_indices(np.diff(offsets))]
    )
    return row_sums(np.log(doc_freqs) * in_prefix, offsets) / (sizes - min_overlap + 1)


def _find_components(prefixed: DataFrame, similarity: Similarity) -> DataFrame:
    """Map each matched ``node`` to the ``root`` of its connected component."""
    base_postings = _postings(prefixed, similarity)
    postings = store_step(
        base_postings.join(choose_prefix_matches(base_postings, similarity), "node"),
        "postings",
    )
    leader = F.max(F.struct("centrality", "node", "size", "remaining")).alias("leader")
    leaders = store_step(
        postings.groupBy("shingle")
        .agg(leader, F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
        .select("shingle", "leader.node", "leader.size", "leader.remaining"),
        "leaders",
    )
    is_different_node = F.col("probe.node") != F.col("held.node")
    min_matches = F.col("probe.matches")
    leader_pairs = _candidate_pairs(
        _matches(
            postings, leaders, ["shingle"], is_different_node, min_matches, similarity
        )
    )
    initial_components = connected_components(
        _verified(leader_pairs, prefixed, similarity)
    )

    cross_pairs = _cross_component_candidates(
        _with_root(postings, initial_components), similarity
    )
    cross_edges = _verified(cross_pairs, prefixed, similarity)
    if cross_edges.isEmpty():
        return initial_components
    return connected_components(
        cross_edges.unionByName(initial_components.toDF("a", "b"))
    )


def _postings(prefixed: DataFrame, similarity: Similarity) -> DataFrame:
    """Explode each set's longest prefix into one row per ``shingle``.

    ``remaining`` counts the shingles from that position to the end of the set, inclusive.
    """
    shared_count = F.size("shingles")
    prefix = F.slice(
        "shingles", 1, shared_count - _min_overlap(similarity) + similarity.max_matches
    )
    return (
        prefixed.withColumns({"shared": shared_count, "shingles": prefix})
        .select("*", F.posexplode("shingles").alias("place", "shingle"))
        .withColumn("remaining", F.col("shared") - F.col("place"))
        .drop("shingles", "shared", "place")
    )


def _cross_component_candidates(
    postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return all candidate pairs with different roots.

    The largest component in a posting list does not probe it, so either set of a pair may be the
    probe side, depending on the shingle. Matches from both directions are summed and compared with
    the lower of the two sets' required match counts, which both prefixes cover.

    Long posting lists are split into blocks, each joined with the probes in a separate task.
    """
    cross_shingles = store_step(
        postings.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(
            F.max_by("root", "count").alias("largest"),
            F.ceil(F.sum("count") / POSTINGS_PER_BLOCK).alias("blocks"),
            F.count("*").alias("roots"),
        )
        .where(F.col("roots") > 1),
        "contested-shingles",
    )
    cross_postings = store_step(
        postings.join(cross_shingles, "shingle"), "contested-postings"
    )
    probes = cross_postings.where(F.col("root") != F.col("largest")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    index = cross_postings.withColumn("block", F.pmod("node", "blocks"))
    index_root = F.col("held.root")
    is_canonical_order = (index_root == F.col("held.largest")) | (
        F.col("probe.root") < index_root
    )
    min_matches = F.least("probe.matches", "held.matches")
    matches = _matches(
        probes, index, ["shingle", "block"], is_canonical_order, min_matches, similarity
    )
    return _candidate_pairs(
        matches.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
    )


def _matches(
    probes: DataFrame,
    index: DataFrame,
    join_keys: list[str],
    pair_filter: Column,
    min_matches: Column,
    similarity: Similarity,
) -> DataFrame:
    """Return a row per shingle that can be among a similar pair's first ``min_matches`` matches."""
    sizes = [F.col("probe.size"), F.col("held.size")]
    max_overlap = F.least("probe.remaining", "held.remaining") + min_matches - 1
    return (
        probes.where(F.col("remaining") + F.col("matches") > _min_overlap(similarity))
        .alias("probe")
        .join(index.alias("held"), join_keys)
        .where(
            pair_filter
            & _meets_threshold(F.least(max_overlap, *sizes), *sizes, similarity)
        )
        .select("probe.node", "held.node", min_matches)
        .toDF("a", "b", "asked")
    )


def _candidate_pairs(matches: DataFrame) -> DataFrame:
    """Return the pairs ``a``, ``b`` with at least ``asked`` prefix matches."""
    match_counts = matches.groupBy("a", "b", "asked").count()
    return match_counts.where(F.col("count") >= F.col("asked")).select("a", "b")


def _verified(
    candidates: DataFrame, prefixed: DataFrame, similarity: Similarity
) -> DataFrame:
    shingle_sets = prefixed.select("node", "size", "shingles")
    for side in ("a", "b"):
        candidates = candidates.join(
            shingle_sets.toDF(side, f"{side}_size", f"{side}_shingles"), side
        )
    overlap = F.size(F.array_intersect("a_shingles", "b_shingles")).cast("long")
    edges = candidates.where(
        _meets_threshold(overlap, F.col("a_size"), F.col("b_size"), similarity)
    )
    return store_step(edges.select("a", "b"), "similar-sets")


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, similarity: Similarity
) -> Column:
    return 100 * overlap >= similarity.percent * (size + other_size - overlap)


def _min_overlap(similarity: Similarity) -> Column:
    """Return the minimum overlap a set needs, even with the smallest set it could match."""
    return F.ceil(F.col("size") * similarity.percent / 100).cast("int")


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _is_representative() -> Column:
    return F.col("first") == F.struct(*KEY)
