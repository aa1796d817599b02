"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Sketch every text in a single scan. Texts with identical shingle sets collapse into one *node*.
2. Nodes that match in a band share a bucket, whose smallest node is its *hub*. A hub's buckets form
   its *neighbourhood*. Every candidate pair shares a neighbourhood, so pairs are never enumerated.
3. Partition each neighbourhood into *tiles* of bounded size; most fit in one. A task compares the
   full shingle sets in a tile and merges matches with union-find. Star joins then merge the
   components across tiles.
4. In multi-tile neighbourhoods, cross-tile pairs remain to be checked. Pairs within the largest
   component are skipped, which handles skew from heavily duplicated texts. So are pairs of node
   blocks with too many exclusive shingles to match, which handles skew from shared boilerplate.
   All other block pairs are compared in a tile, so no candidate is missed.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    monotonically_increasing_id,
    row_number,
    struct,
)

from cabledger.llm.batches import (
    to_list_array,
    or_empty,
    map_text_chunks,
    to_struct_array,
)
from cabledger.llm.hashing import content_key, document_key
from cabledger.llm.superminhash import band_keys, shingle_sets, compute_signatures
from cabledger.llm.tables import broadcast_if_small, all_columns, filter_by_key, stored
from cabledger.operators.graphs import connected_components
from cabledger.operators.joins import join_aggregates

# A node uses one tile slot, plus one for each multiple of this many shingles.
_SHINGLES_PER_SLOT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their `shingle_words`-grams is at least `percent`%.

    With the default bands, the LSH false-negative rate is about 5e-6 at exactly 75% similarity and
    5e-8 at 80%. `tile_places` controls how many texts a task compares at once, and therefore its
    memory use; it does not affect recall.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    tile_places: int = 1000


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its group's smallest id) and `kept`.

    Text is split on whitespace and ASCII-lowercased. A text shorter than a shingle counts as one
    shingle; null or blank texts have none and never match. `kept` is true when `doc_id` equals
    `component_id`, so duplicate rows get identical results. Rows that share an id are each grouped
    by their own text. A row with a null id is also grouped, but can only represent a group with no
    ids, whose `component_id` is null. Other columns are ignored; empty input yields empty output.
    """
    is_representative = expr("coalesce(doc_id = component_id, key = leader_key)")
    return _with_representatives(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `group_near_duplicates`.

    The row with the smallest id is kept, with ties broken by content hash.
    """
    duplicate_keys = stored(
        _with_representatives(docs, similarity)
        .groupBy("key", expr("key = leader_key").alias("leads"))
        .count()
        .where("count > 1 OR NOT leads"),
        "contested-documents",
    )
    unique_docs = filter_by_key(
        docs, document_key(), duplicate_keys.select("key"), listed=False
    )
    tied_keys = duplicate_keys.where("leads").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    window = Window.partitionBy(document_key()).orderBy(content_key(*all_columns(docs)))
    deduplicated = (
        filter_by_key(docs, document_key(), tied_keys, listed=True)
        .select(struct("*").alias("row"), row_number().over(window).alias("rank"))
        .where("rank = 1")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _with_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `key` and `n_shingles` with its `component_id` and `leader_key`."""
    keyed_docs = docs.select("doc_id", document_key().alias("key"), "text")
    sketches = stored(_with_lsh_bands(keyed_docs, similarity), "sketches")
    sort_exprs = ("doc_id IS NULL AS nameless", "doc_id", "key")
    first_doc = F.min(struct(*map(expr, sort_exprs), "n_shingles", "bands")).alias(
        "first"
    )
    nodes = stored(
        sketches.groupBy("set_key")
        .agg(first_doc)
        .select("set_key", "first.*", monotonically_increasing_id().alias("node")),
        "distinct-sets",
    )
    matched_nodes = nodes.join(_find_components(keyed_docs, nodes, similarity), "node")
    representatives = matched_nodes.groupBy("root").agg(
        F.min(struct(*map(expr, sort_exprs))).alias("leader")
    )
    matched_sets = join_aggregates(
        matched_nodes.select("set_key", "root"), representatives, ["root"]
    )
    set_components = nodes.join(matched_sets, "set_key", "left").selectExpr(
        "set_key",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(leader.key, key) AS leader_key",
    )
    return join_aggregates(sketches.drop("bands"), set_components, ["set_key"])


def _with_lsh_bands(keyed_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = compute_signatures(sets, similarity.bands * similarity.band_rows)
        keys = band_keys(signatures, similarity.bands)[sizes > 0]
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            ),
            bands=to_list_array(keys.reshape(-1), (sizes > 0) * similarity.bands),
        )

    sketch = map_text_chunks(
        compute_sketches,
        "n_shingles bigint, digest binary, bands array<bigint>",
        "text",
    )
    return keyed_docs.withColumn("found", sketch).selectExpr(
        "doc_id",
        "key",
        "found.n_shingles",
        "found.bands",
        "IF(found.n_shingles > 0, found.digest, key) AS set_key",
    )


def _find_components(
    keyed_docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected component `root` of each `node` with at least one match."""
    members = stored(_candidate_neighbourhoods(nodes, similarity), "circles")
    candidates = stored(
        nodes.join(members, "node", "left_semi").select("key", "node"), "candidates"
    )
    texts = stored(
        keyed_docs.join(broadcast_if_small(candidates), "key")
        .select("node", or_empty("text").alias("text"))
        .dropDuplicates(["node"]),
        "candidate-texts",
    )
    tile_ids_sql = "IF(node = hub, sequence(0, tiles - 1), array(pmod(xxhash64(node, hub), tiles)))"
    tiles = members.selectExpr(
        "hub", "node", "node AS root", f"explode({tile_ids_sql}) AS tile"
    )
    roots = connected_components(_verified_links(tiles, texts, similarity))

    skewed_members = members.where("tiles > 1")
    if not skewed_members.isEmpty():
        skewed_members = skewed_members.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        tiles = _candidate_tiles(
            _filter_by_similarity_bound(skewed_members, texts, similarity), similarity
        )
        edges = stored(_verified_links(tiles, texts, similarity), "crowd-links")
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges))
    return roots.union(roots.select(col("root").alias("node"), "root").distinct())


def _candidate_neighbourhoods(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `hub`, every `node` sharing a bucket with it, and the number of `tiles` needed."""
    entries = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    shared_buckets = buckets.where("size > 1").drop("size")
    members = (
        join_aggregates(entries, shared_buckets, ["bucket"])
        .select("hub", "node", "n_shingles")
        .distinct()
    )
    members = stored(members, "bucket-members")
    tile_counts = members.groupBy("hub").agg(
        ceil(_count_tile_slots() / similarity.tile_places).alias("tiles")
    )
    return join_aggregates(members, tile_counts, ["hub"])


def _count_tile_slots() -> Column:
    """Return an aggregate expression for the number of tile slots used by a group of nodes."""
    return F.sum(1 + floor(col("n_shingles") / _SHINGLES_PER_SLOT))


def _filter_by_similarity_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could match another component, adding two counts that bound similarity.

    `own` counts exclusive shingles, which occur in no other component and so only enlarge the union.
    `room` is the most exclusive shingles a match can have, even if it contains all the shared ones.
    """

    def compute_shingles(chunk: pa.Array) -> pa.Array:
        sets = shingle_sets(chunk, similarity.shingle_words)
        return to_list_array(
            np.concatenate(sets).view(np.int64), np.array(list(map(len, sets)))
        )

    hub_flags = members.groupBy("hub").agg(
        (F.min("root") < F.max("root")).alias("divided")
    )
    members = stored(
        join_aggregates(members, hub_flags.where("divided"), ["hub"], "left_semi"),
        "crowds",
    )
    shingle = explode(map_text_chunks(compute_shingles, "array<bigint>", "text")).alias(
        "shingle"
    )
    node_shingles = texts.join(
        members.select("node", "root").distinct(), "node"
    ).select("*", shingle)
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("spread")
    )
    shared_counts = (
        join_aggregates(node_shingles, shingle_flags.where("spread"), ["shingle"])
        .groupBy("node")
        .count()
    )
    slack = expr(f"100 * count DIV {similarity.percent} - n_shingles").alias("room")
    n_exclusive = expr("n_shingles - count").alias("own")
    bounds = members.join(shared_counts, "node").select(
        "hub", "node", "root", "n_shingles", n_exclusive, slack
    )
    return stored(bounds.where("room >= 0"), "linkable-members")


def _candidate_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a tile for each pair of blocks in a neighbourhood that could produce a new match.

    Neighbourhoods with the same largest component are merged. Nodes inside and outside that
    component go into separate blocks, ordered by their exclusive shingle count (`own`).
    """
    component_sizes = members.groupBy("hub", "root").count()
    largest = component_sizes.groupBy("hub").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    flagged_members = (
        join_aggregates(members, largest, ["hub"])
        .withColumns({"hub": col("largest"), "outside": expr("root != largest")})
        .distinct()
    )
    cumulative_slots = F.sum("places").over(
        Window.partitionBy("hub", "outside").orderBy("own")
    )
    slot_counts = flagged_members.groupBy("hub", "outside", "own").agg(
        _count_tile_slots().alias("places")
    )
    block_id_sql = f"(end - 1 - pmod(xxhash64(node), places)) DIV {similarity.tile_places} AS number"
    assignments = join_aggregates(
        flagged_members,
        slot_counts.withColumn("end", cumulative_slots),
        ["hub", "outside", "own"],
    )
    assignments = stored(
        assignments.withColumn("block", struct("outside", expr(block_id_sql))),
        "crowd-blocks",
    )

    bounds = struct("block", F.min("own").alias("own"), F.max("room").alias("room"))
    blocks = assignments.groupBy("hub", "block").agg(bounds.alias("one"))
    block_pairs = (
        blocks.join(blocks.selectExpr("hub", "one AS other"), "hub")
        .where("one.block.outside OR other.block.outside")
        .where("one.room >= other.own AND other.room >= one.own")
        .selectExpr("hub", "block", "sort_array(array(block, other.block)) AS tile")
    )
    return join_aggregates(assignments, block_pairs, ["hub", "block"]).select(
        "hub", "node", "root", "tile"
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges between known roots. Each tile emits fewer edges than it has nodes."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
        roots, groups = np.unique(tile["root"].to_numpy(), return_inverse=True)
        merged = roots[_merge_similar_groups(sets, groups, similarity.percent)]
        return pa.table(
            {"node": roots[merged != roots], "root": merged[merged != roots]}
        )

    grouped_tiles = tiles.join(texts, "node").groupBy("hub", "tile")
    return grouped_tiles.applyInArrow(verify_tile, "node bigint, root bigint")


def _merge_similar_groups(
    sets: list[np.ndarray], groups: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Merge groups with similar sets by union-find; return each one's smallest connected group id."""
    parents = np.arange(groups.max() + 1)
    sizes = np.array(list(map(len, sets)))
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    codes, vocabulary = pd.factorize(np.concatenate(sets))

    # New matches need shingles shared across groups, so drop the rest and prune sets with too few.
    shingle_group = np.empty(len(vocabulary), int)
    is_shared = np.zeros(len(vocabulary), bool)
    shingle_group[codes] = groups[set_ids]
    is_shared[codes[shingle_group[codes] != groups[set_ids]]] = True
    shared_counts = np.bincount(set_ids[is_shared[codes]], minlength=len(sets))
    eligible = 100 * shared_counts >= threshold_pct * (
        sizes + (sizes - shared_counts).min()
    )
    codes = codes[is_shared[codes] & eligible[set_ids]]
    sizes = sizes[eligible]
    groups = groups[eligible]
    starts = np.cumsum(shared_counts[eligible]) - shared_counts[eligible]

    for probe in range(len(groups) - 1):
        remaining = slice(probe + 1, None)
        probe_root = parents[groups[probe]]
        other_roots = parents[groups[remaining]]
        end = starts[probe + 1]
        if (other_roots == probe_root).all():
            break
        in_probe = np.zeros(len(vocabulary), bool)
        in_probe[codes[starts[probe] : end]] = True
        overlap = np.add.reduceat(
            in_probe[codes[end:]], starts[remaining] - end, dtype=np.int64
        )
        is_similar = 100 * overlap >= threshold_pct * (
            sizes[probe] + sizes[remaining] - overlap
        )
        roots_to_merge = np.append(other_roots[is_similar], probe_root)
        parents[roots_to_merge] = roots_to_merge.min()
        parents = parents[parents]
    return parents
