"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

1. Texts with identical weighted shingles are collapsed into one *node*, so exact duplicates add no further cost.
2. Nodes whose signatures match in a band share an LSH bucket. LSH buckets with the same lowest-ranked node are merged
   into a *candidate bucket* (the ``circle`` column), so nodes that share an LSH bucket also share a candidate bucket.
3. Only texts in candidate buckets are re-read, to store their shingle hashes and a parity signature. Tasks compare the
   signatures within each candidate bucket, which prunes most dissimilar pairs with no false negatives.
4. Each node selects a few of its remaining candidates, and each candidate pair is verified once from the hashes. This
   connects a group of near duplicates at linear cost. A candidate bucket too large for one task is randomly
   partitioned into blocks twice.
5. Candidate buckets that may still contain a link between two classes are compared block by block, with a growing
   candidate quota per node, until no candidate exceeds the quota.

Bucket sizes are not capped, and each text is shuffled at most once. A large group of texts that share content without
being near duplicates, such as pages from one template, does take quadratic work, but only on the signatures.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, coalesce_by_row_count, create_local_df
from decoytrail.llm.batches import (
    SLICE_BYTES,
    WordHasher,
    to_python_strings,
    iter_row_slices,
    iter_slice_bounds,
)
from decoytrail.llm.corpus import ROW_KEY_FIELD, row_key, deduplicate_groups
from decoytrail.llm.grids import assign_pairwise_tiles, apply_per_tile, tile_key_sql
from decoytrail.llm.parities import (
    SIGNATURE_SCHEMA,
    SIGNATURE_COLUMNS,
    TOLERANCE,
    build_signature_columns,
    similarity_upper_bounds,
)
from decoytrail.llm.probminhash import (
    ShingleBag,
    compute_band_keys,
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from decoytrail.operators.bloom import join_small_table
from decoytrail.operators.components import LABELS_SCHEMA, label_connected_components
from decoytrail.operators.joins import skew_safe_join
from decoytrail.settings import SEED
from decoytrail.storage.scratch import StagedTable, read_staged_tables, stage, tidy

# Maximum candidates per node in the first round, and the factor by which that quota grows each round.
INITIAL_QUOTA = 2
QUOTA_GROWTH_FACTOR = 16

# Above this many blocks, exploding all shingles to prune a candidate bucket is cheaper than comparing all block pairs.
LARGE_BUCKET_BLOCKS = 8

# Minimum shingle count charged per text when sizing blocks, which also bounds the number of texts per block.
MIN_LOAD = 512


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum probability Jaccard similarity for two texts to be linked.
        shingle_words: Words per shingle. Words are split on whitespace and compared case-insensitively.
        n_bands: Bands per signature. With the defaults, about 1 in 17,000 pairs at the threshold shares no band.
        band_slots: Slots per band.
        block_shingles: Approximate maximum number of shingles per block. Bounds memory use and does not affect which
            texts are linked among those that share a band.
        seed: Random seed for the signatures.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_slots: int = 6
    block_shingles: int = 1 << 19
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {self.threshold}"
            )
        if (
            min(self.shingle_words, self.n_bands, self.band_slots, self.block_shingles)
            < 1
        ):
            raise ValueError("shingles, bands and blocks must not be empty")


DEFAULT_SETTINGS = NearDuplicateSettings()


@tidy
def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group documents into duplicate classes, the connected components of the verified similarity graph.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest id in its class), ``class_size`` and
    ``kept``, which flags the row with that id. Exact duplicates of that row are flagged too, and a null id is chosen
    only if the class has no other id. Texts are compared in full, without truncation. A text shorter than a shingle
    matches only texts with the same words; null, empty and blank texts form one class. The threshold is inclusive.
    Other columns are ignored regardless of their names, and empty input returns an empty result.
    """
    return _assign_duplicate_classes(docs, settings).selectExpr(
        "row_key.doc_id", "keeper.doc_id AS class_id", "class_size", "kept"
    )


@tidy
def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per class of ``near_duplicate_classes``, preserving all columns."""
    return deduplicate_groups(
        docs, _assign_duplicate_classes(docs, settings).filter("class_size > 1")
    )


def propose_partners(
    threshold: float, quota: int, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Return up to ``quota + 1`` right-side candidates for each left-side row of the tile, ordered by ``draw``.

    A candidate belongs to a different class and passes the signature filter. The extra candidate signals that the row
    exceeds its quota.
    """
    labels = tile["label"].to_numpy()
    sort_keys = tile["draw"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("on_left", "on_right")
    )
    right = right[np.argsort(sort_keys[right])]
    src_rows, dst_rows = [], []
    for row, bounds in zip(
        left, similarity_upper_bounds(tile, left, right), strict=True
    ):
        candidates = right[
            (bounds >= threshold - 2 * TOLERANCE) & (labels[right] != labels[row])
        ][: quota + 1]
        src_rows += [row] * len(candidates)
        dst_rows += candidates.tolist()
    bucket_ids = tile["circle"].to_numpy()
    nodes = tile["node"].to_numpy()
    return pa.record_batch(
        {
            "circle": bucket_ids[src_rows],
            "src": nodes[src_rows],
            "dst": nodes[dst_rows],
            "dst_draw": sort_keys[dst_rows],
        }
    )


def _assign_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    sketches = stage(_compute_sketches(docs, settings))
    assignments = skew_safe_join(
        sketches.select("row_key", "content"),
        _compute_classes(docs, sketches, settings),
        ["content"],
    )
    return assignments.withColumn("kept", F.expr("row_key = keeper"))


def _compute_sketches(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for rows in iter_row_slices(batches):
            bags = build_shingle_bags(
                to_python_strings(rows["text"]), hasher, settings.shingle_words
            )
            bands = compute_band_keys(
                compute_signatures(
                    bags, settings.n_bands * settings.band_slots, settings.seed
                ),
                settings.n_bands,
            )
            content_hashes = [
                hashlib.sha256(bag.keys.tobytes() + bag.weights.tobytes()).digest()[:16]
                for bag in bags
            ]
            loads = [max(len(bag.keys), MIN_LOAD) for bag in bags]
            yield pa.record_batch(
                {
                    "row_key": rows["row_key"],
                    "content": content_hashes,
                    "load": loads,
                    "bands": [*bands],
                }
            )

    schema = f"{ROW_KEY_FIELD}, content BINARY, load BIGINT, bands ARRAY<BIGINT>"
    return docs.select(row_key(), "text").mapInArrow(sketch_batches, schema)


def _compute_classes(
    docs: DataFrame, sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the class representative (``keeper``) and ``class_size`` for each distinct ``content`` hash."""
    distinct_contents = aggregate(
        sketches,
        ["content"],
        best="min(struct(row_key.doc_id IS NULL AS lacks_id, row_key))",
        n_rows="count(*)",
        load="first(load)",
        bands="first(bands)",
    )
    nodes = StagedTable(
        distinct_contents.withColumn("node", F.monotonically_increasing_id())
    )
    labels = _label_connected_components(docs, nodes.rows, settings)
    labelled_nodes = stage(
        coalesce_by_row_count(
            _with_labels(nodes.rows.drop("bands"), labels), nodes.count
        )
    )
    classes = aggregate(
        labelled_nodes, ["label"], keeper="min(best).row_key", class_size="sum(n_rows)"
    )
    return skew_safe_join(labelled_nodes, classes, ["label"]).select(
        "content", "keeper", "class_size"
    )


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.withColumnRenamed("id", "node"), "node", "left")
    return joined.withColumn("label", F.coalesce("label", "node"))


def _label_connected_components(
    docs: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return ``(id, label)`` for every node with at least one verified link."""
    members = _build_candidate_buckets(nodes, settings)
    candidate_nodes = StagedTable(
        coalesce_by_row_count(
            members.rows.select("node", "row_key").distinct(), members.count
        )
    )
    bags = _materialize_shingle_bags(docs, candidate_nodes, settings)
    signatures = bags.drop("keys", "weights")
    tiles = _assign_initial_tiles(members.rows)
    pending_buckets = members.rows.filter("n_blocks > 1").select("circle")
    labels = create_local_df(docs.sparkSession, [], LABELS_SCHEMA)
    verified_pairs = []
    quota = INITIAL_QUOTA
    while members.count:
        candidates = _generate_candidate_pairs(
            tiles.join(signatures, "node"), members.count, settings.threshold, quota
        )
        if candidates.count:
            verified_pairs.append(
                _verify_pairs(
                    _filter_unverified_pairs(candidates, verified_pairs),
                    bags,
                    settings.threshold,
                )
            )
            if verified_pairs[-1]["n_links"]:
                # Candidate pairs mostly form stars around one node, so a small radius contracts the graph well.
                components = label_connected_components(
                    read_staged_tables(verified_pairs).filter("is_link"), radius=1
                )
                labels = stage(
                    coalesce_by_row_count(
                        components, sum(table.count for table in verified_pairs)
                    )
                )
        if quota > INITIAL_QUOTA and not candidates["n_held_back"]:
            break
        pending_buckets = pending_buckets.union(
            candidates.rows.filter("is_held_back").select("circle")
        )
        members = _find_unresolved_members(
            members, pending_buckets, labels, bags, settings.threshold
        )
        tiles = assign_pairwise_tiles(
            members.rows.withColumn("group", F.col("circle")), settings.block_shingles
        )
        pending_buckets = pending_buckets.limit(0)
        quota = quota * QUOTA_GROWTH_FACTOR
    return labels


def _build_candidate_buckets(
    nodes: DataFrame, settings: NearDuplicateSettings
) -> StagedTable:
    """Return the members of each candidate bucket, with the bucket's size in blocks.

    Nodes are ranked by content hash, so the buckets do not depend on input order. Each node's ``load`` is capped at
    half a block, so any two texts fit in one block regardless of their length.
    """
    capped_load_sql = f"least(load, {-(settings.block_shingles // -2)}) AS load"
    ranked = nodes.selectExpr(
        "node", "best.row_key", "xxhash64(content) AS draw", capped_load_sql, "bands"
    )
    entries = ranked.selectExpr("* EXCEPT (bands)", "explode(bands) AS bucket")
    lsh_buckets = aggregate(entries, ["bucket"], circle="min(draw)", n="count(*)")
    shared_buckets = StagedTable(
        lsh_buckets.filter("n > 1"), n_entries="coalesce(sum(n), 0)"
    )
    memberships = (
        join_small_table(
            entries, shared_buckets.rows.drop("n"), shared_buckets.count, ["bucket"]
        )
        .drop("bucket")
        .distinct()
    )
    members = StagedTable(
        coalesce_by_row_count(memberships, shared_buckets["n_entries"])
    )
    bucket_sizes = aggregate(
        members.rows,
        ["circle"],
        n_blocks=f"ceil(sum(load) / {settings.block_shingles})",
    )
    return StagedTable(
        coalesce_by_row_count(
            skew_safe_join(members.rows, bucket_sizes, ["circle"]), members.count
        )
    )


def _materialize_shingle_bags(
    docs: DataFrame, candidate_nodes: StagedTable, settings: NearDuplicateSettings
) -> DataFrame:
    """Stage the shingle ``keys``, ``weights`` and parity signature of each ``node`` in ``candidate_nodes``."""

    def serialize_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for rows in iter_row_slices(batches):
            bags = build_shingle_bags(
                to_python_strings(rows["text"]), hasher, settings.shingle_words
            )
            serialized = {
                name: [getattr(bag, name).tobytes() for bag in bags]
                for name in ShingleBag._fields
            }
            yield pa.record_batch(
                {"node": rows["node"]} | serialized | build_signature_columns(bags)
            )

    texts = join_small_table(
        docs.select(row_key(), "text"),
        candidate_nodes.rows,
        candidate_nodes.count,
        ["row_key"],
    ).select("node", "text")
    bags = StagedTable(
        texts.mapInArrow(
            serialize_bags,
            f"node BIGINT, keys BINARY, weights BINARY, {SIGNATURE_SCHEMA}",
        )
    )
    return (
        bags.rows
        if bags.count == candidate_nodes.count
        else stage(bags.rows.dropDuplicates(["node"]))
    )


def _deserialize_bags(batch: pa.RecordBatch, prefix: str = "") -> Iterator[ShingleBag]:
    for keys, weights in zip(
        batch[f"{prefix}keys"], batch[f"{prefix}weights"], strict=True
    ):
        yield ShingleBag(
            np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(weights.as_py())
        )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    replicated = members.selectExpr(
        "*", "explode(IF(n_blocks > 1, array(0, 1), array(0))) AS deal"
    )
    tile = tile_key_sql(
        "circle", "deal", "pmod(xxhash64(circle, deal, draw), n_blocks)"
    )
    return replicated.selectExpr(
        "*", tile, "node AS label", "true AS on_left", "true AS on_right"
    )


def _generate_candidate_pairs(
    tiles: DataFrame, n_members: int, threshold: float, quota: int
) -> StagedTable:
    """Generate ``(src, dst)`` candidate pairs per tile, flagging those beyond the ``src`` quota as ``is_held_back``."""
    projected = tiles.select(
        "tile",
        "circle",
        "node",
        "draw",
        "label",
        "on_left",
        "on_right",
        *SIGNATURE_COLUMNS,
    )
    schema = "circle BIGINT, src BIGINT, dst BIGINT, dst_draw BIGINT"
    candidates = apply_per_tile(
        projected, partial(propose_partners, threshold, quota), schema
    )
    over_quota_sql = f"dense_rank() OVER (PARTITION BY src ORDER BY dst_draw, dst) > {quota} AS is_held_back"
    return StagedTable(
        coalesce_by_row_count(
            candidates.selectExpr("*", over_quota_sql), n_members * quota
        ),
        n_held_back="count_if(is_held_back)",
    )


def _filter_unverified_pairs(
    candidates: StagedTable, verified_pairs: list[StagedTable]
) -> StagedTable:
    """Deduplicate the within-quota candidate pairs regardless of direction, and drop those already verified."""
    pair_key_sql = "struct(least(src, dst) AS low, greatest(src, dst) AS high) AS pair"
    pairs = aggregate(
        candidates.rows.filter("NOT is_held_back").selectExpr("src", pair_key_sql),
        ["pair"],
        src="min(src)",
    )
    if verified_pairs:
        pairs = pairs.join(
            read_staged_tables(verified_pairs).selectExpr(pair_key_sql),
            "pair",
            "left_anti",
        )
    return StagedTable(
        coalesce_by_row_count(
            pairs.selectExpr("src", "IF(src = pair.low, pair.high, pair.low) AS dst"),
            candidates.count,
        )
    )


def _verify_pairs(pairs: StagedTable, bags: DataFrame, threshold: float) -> StagedTable:
    """Set ``is_link`` for each pair by comparing its exact probability Jaccard similarity with the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarities = np.fromiter(
                map(
                    probability_jaccard,
                    _deserialize_bags(batch),
                    _deserialize_bags(batch, "dst_"),
                ),
                float,
            )
            yield batch.select(["src", "dst"]).append_column(
                "is_link", similarities >= threshold - TOLERANCE
            )

    src_bags = join_small_table(
        bags.selectExpr("node AS src", "keys", "weights"),
        pairs.rows,
        pairs.count,
        ["src"],
    )
    dst_bags = bags.selectExpr(
        "node AS dst", "keys AS dst_keys", "weights AS dst_weights"
    )
    joined = skew_safe_join(
        src_bags,
        join_small_table(
            dst_bags, pairs.rows.select("dst").distinct(), pairs.count, ["dst"]
        ),
        ["dst"],
    )
    return StagedTable(
        joined.mapInArrow(verify_batches, "src BIGINT, dst BIGINT, is_link BOOLEAN"),
        n_links="count_if(is_link)",
    )


def _find_unresolved_members(
    members: StagedTable,
    pending_buckets: DataFrame,
    labels: DataFrame,
    bags: DataFrame,
    threshold: float,
) -> StagedTable:
    """Return the members of ``pending_buckets`` that may still link to another class in the same bucket."""
    pending_members = skew_safe_join(
        members.rows.drop("label"), pending_buckets.distinct(), ["circle"], "left_semi"
    )
    members = _filter_multi_class_buckets(
        _with_labels(pending_members, labels), members.count
    )
    if not members["n_in_crowds"]:
        return members
    prunable = _find_prunable_members(
        members.rows.filter(f"n_blocks > {LARGE_BUCKET_BLOCKS}"), bags, threshold
    )
    is_prunable = F.expr(f"node = apart AND n_blocks > {LARGE_BUCKET_BLOCKS}")
    return _filter_multi_class_buckets(
        members.rows.join(prunable, is_prunable, "left_anti"), members.count
    )


def _filter_multi_class_buckets(members: DataFrame, n_members: int) -> StagedTable:
    """Keep buckets with multiple classes. The largest class is flagged ``is_passive`` to skip comparisons within it."""
    members = stage(coalesce_by_row_count(members.drop("is_passive"), n_members))
    class_sizes = members.groupBy("circle", "label").count()
    bucket_stats = aggregate(
        class_sizes,
        ["circle"],
        core="max_by(label, struct(count, label))",
        n_classes="count(*)",
    )
    multi_class_members = skew_safe_join(
        members, bucket_stats.filter("n_classes > 1"), ["circle"]
    )
    flagged = multi_class_members.selectExpr(
        *members.columns, "label = core AS is_passive"
    )
    return StagedTable(
        coalesce_by_row_count(flagged, n_members),
        n_in_crowds=f"count_if(n_blocks > {LARGE_BUCKET_BLOCKS})",
    )


def _find_prunable_members(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return nodes (as ``apart``) with more than ``1 - threshold`` of their weight on shingles unique to their class.

    These nodes cannot link to another class. This prunes large groups of texts that only share a passage at linear cost.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[start:end]
            for batch in batches
            for start, end in iter_slice_bounds(batch["keys"], SLICE_BYTES)
        ):
            slice_bags = list(_deserialize_bags(rows))
            yield (
                rows.select(["node", "label"])
                .take(
                    np.repeat(
                        np.arange(len(slice_bags)),
                        [len(bag.keys) for bag in slice_bags],
                    )
                )
                .append_column(
                    "shingle",
                    np.concatenate([bag.keys for bag in slice_bags]).view(np.int64),
                )
                .append_column(
                    "share",
                    np.concatenate(
                        [bag.weights / bag.weights.sum() for bag in slice_bags]
                    ),
                )
            )

    labels = StagedTable(members.select("node", "label").distinct())
    labelled_bags = join_small_table(
        bags.select("node", "keys", "weights"), labels.rows, labels.count, ["node"]
    )
    shingles = labelled_bags.mapInArrow(
        explode_shingles, "node BIGINT, label BIGINT, shingle BIGINT, share DOUBLE"
    )
    single_class_shingles = aggregate(
        shingles, ["shingle"], is_private="min(label) = max(label)"
    ).filter("is_private")
    weight_shares = aggregate(
        skew_safe_join(shingles, single_class_shingles, ["shingle"], "left_semi"),
        ["node"],
        private_share="sum(share)",
    )
    return weight_shares.filter(
        F.col("private_share") > 1 - threshold + 2 * TOLERANCE
    ).selectExpr("node AS apart")
