"""An exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

If ``A`` is the document-by-shingle incidence matrix, ``A`` times its transpose holds every pairwise
overlap. Nearly all overlaps are below the threshold, so bounds derived from set sizes select which
blocks of the product to compute:

1. Shingles are ordered globally, frequent ones last. Linked documents must share several shingles
   in their prefixes (Wang, Li and Feng, 2012), so only prefixes, about a quarter, are shuffled.
2. A document with enough shared prefix shingles is assigned to a bucket for each, keyed by the
   smallest document id containing that shingle. The most frequent ones can be skipped, and linked
   documents still always share a bucket.
3. Buckets are split into blocks of bounded size. A task multiplies a pair of blocks (a tile) over
   their full sets, and discards pairs whose overlap is too small for their sizes. It returns a row
   per document, never per pair.

Three kinds of skew would make a bucket's product quadratic, and each is handled. Identical sets are
deduplicated. Documents that share a common passage, but differ too much elsewhere to link, are not
compared (Xiao et al., 2008). When only the components are needed, a large bucket is first randomly
partitioned twice into small groups. That connects near-duplicates at linear cost, after which they
need no further comparison with each other.

Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tapstand.functions import column
from tapstand.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    map_text_batches,
    apply_text_udf,
    sanitize_text,
)
from tapstand.llm.incidence import intersection_sizes, label_components
from tapstand.llm.shingles import shingle_sets
from tapstand.operators.components import connected_components
from tapstand.operators.joins import join_lookup, join_materialized, with_group_totals
from tapstand.operators.ordering import one_per_key
from tapstand.sources.scratch import scratch_table, staged_table

# Requiring more shared shingles lengthens the prefixes, but yields fewer false candidates.
_LEAST_SHARED = 3
_ONE_MORE_SHARED_PER = 16

# Bit flags in a bucket member's ``marks``. Members that share a flag need not be compared.
_SETTLED, _DISTANT = 1, 2
_N_MARKINGS = 4

_PROFILE = (
    "id long, size long, digest binary, rare array<long>, spare long, "
    "buckets array<long>, n_close int"
)


@dataclass(frozen=True)
class JaccardConfig:
    """Documents link if the Jaccard index of their ``width``-word shingles reaches ``percent``.

    The other fields bound task memory and broadcast size, and never change the result.
    """

    width: int = 5
    percent: int = 80
    hand_documents: int = 48
    block_documents: int = 1024
    block_shingles: int = 1 << 20
    common_shingles: int = 1 << 18

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def prefix(self, size: int) -> tuple[int, int]:
        """Return a set's prefix length and how many prefix shingles a match must share."""
        min_overlap = -(-size * self.percent // 100)
        min_shared = min(
            min_overlap, _LEAST_SHARED + min_overlap // _ONE_MORE_SHARED_PER
        )
        return size - min_overlap + min_shared, min_shared

    def close_prefix(self, size: int) -> int:
        """Return the prefix length within which the smaller of two linked sets shares a shingle."""
        return size * (100 - self.percent) // (100 + self.percent) + 1


def jaccard_join(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rule: JaccardConfig = JaccardConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and optionally ``n_links`` for each integer key.

    ``component_id`` is the smallest key in the connected component, and is exact in both modes.
    ``n_links`` counts the other documents linked directly, which is quadratic in the group size.

    A null text, or one without words, has no shingles and no links. Rows that share a key must be
    duplicates, and count as one document. Null keys are ignored. Other columns are not read.
    """
    result = (
        _run_jaccard_join(df, key, text, rule, count_links)
        .drop("n_rows")
        .withColumnRenamed("id", key)
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rule: JaccardConfig = JaccardConfig(),
) -> DataFrame:
    """Deduplicate each group found by ``jaccard_join``, keeping one row with the smallest key.

    Columns are unchanged. Rows with a null key or no words belong to no group and are kept.
    """
    duplicates = _run_jaccard_join(df, key, text, rule, count_links=False).filter(
        "component_id != id OR n_rows > 1"
    )
    keep_flags = duplicates.select("id", expr("component_id = id AS is_first"))
    records = df.select(
        column(key).cast("long").alias("id"), struct("*").alias("record")
    )
    flagged = join_lookup(records, keep_flags, ["id"], "left")
    deduplicated = one_per_key(flagged.filter("is_first"), "id")
    return (
        flagged.filter("is_first IS NULL").unionByName(deduplicated).select("record.*")
    )


def _run_jaccard_join(
    df: DataFrame, key: str, text: str, rule: JaccardConfig, count_links: bool
) -> DataFrame:
    documents = df.select(
        column(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    documents = documents.dropna(subset="id")
    with staged_table(
        _build_prefix_profiles(
            documents, _find_frequent_shingles(documents, rule), rule
        )
    ) as profiles:
        set_groups = scratch_table(_group_equal_sets(profiles))
        members = _assign_buckets(
            profiles, set_groups.filter("id = first AND size > 0"), rule
        )
    sets = scratch_table(_build_shingle_sets(documents, members, rule))

    if count_links:
        links = _multiply(sets, _assign_all_pairs_tiles(members, rule), rule)
    else:
        links = _multiply(sets, _assign_random_tiles(members), rule)
        unresolved = _filter_unresolved_buckets(
            members.filter("n_hands > 1"), _components_from_links(links)
        )
        links = links.unionByName(
            _multiply(sets, _assign_all_pairs_tiles(unresolved, rule), rule)
        )

    components = with_group_totals(
        _components_from_links(links), ["component"], smallest=F.min("node")
    )
    linked = links.groupBy(col("id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    linked = linked.join(components, "node").selectExpr(
        "node AS first", "smallest", "n_links"
    )
    return join_lookup(set_groups, linked, ["first"], "left").selectExpr(
        "id",
        "size AS n_shingles",
        "coalesce(smallest, first) AS component_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "n_rows",
    )


def _find_frequent_shingles(documents: DataFrame, rule: JaccardConfig) -> pa.Table:
    """Return the shingles repeated most within batches, rarest first, each with a ``holder`` id.

    All other shingles occur in too few documents to cause task skew.
    """

    def count_repeated_shingles(batch: pa.RecordBatch) -> pa.Table:
        sets = shingle_sets(batch["text"], rule.width)
        all_shingles = np.concatenate(sets)
        shingles, counts = np.unique(all_shingles, return_counts=True)
        shingles = shingles[counts > 1]
        counts = counts[counts > 1]
        indices = pc.index_in(all_shingles, pa.array(shingles)).fill_null(-1).to_numpy()
        ids = np.repeat(
            batch["id"].to_numpy(), [len(doc_shingles) for doc_shingles in sets]
        )
        min_doc_ids = np.full(len(shingles), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, indices[indices >= 0], ids[indices >= 0])
        return pa.table({"shingle": shingles, "n": counts, "holder": min_doc_ids})

    partial = map_text_batches(
        count_repeated_shingles, documents, "shingle long, n long, holder long"
    )
    totals = partial.groupBy("shingle").agg(
        F.sum("n").alias("n"), F.min("holder").alias("holder")
    )
    frequent = (
        totals.orderBy(desc("n"), "shingle").limit(rule.common_shingles).toArrow()
    )
    return frequent.sort_by([("n", "ascending"), ("shingle", "ascending")])


def _build_prefix_profiles(
    documents: DataFrame, frequent: pa.Table, rule: JaccardConfig
) -> DataFrame:
    """Compute the size, digest and prefix of each document's shingle set.

    The prefix is stored as its ``rare`` shingles and the ``buckets`` of its frequent ones. A match
    shares several and one is enough to find it, so the last few are omitted. ``spare`` is how many
    rare shingles can still be dropped once their frequencies are known. Buckets that come from the
    ``close_prefix`` are also listed in ``close``.
    """
    shingles = frequent["shingle"].to_numpy()
    bucket_ids = frequent["holder"].to_numpy()

    def profile_batch(batch: pa.RecordBatch) -> pa.Table:
        sets = shingle_sets(batch["text"], rule.width)
        sizes = [len(doc_shingles) for doc_shingles in sets]
        ranks = (
            pc.index_in(np.concatenate(sets), pa.array(shingles))
            .fill_null(-1)
            .to_numpy()
        )
        rare = []
        n_droppable = []
        buckets = []
        n_close = []
        for doc_shingles, doc_ranks in zip(
            sets, np.split(ranks, sizes_to_offsets(sizes)[1:-1])
        ):
            prefix_length, min_shared = rule.prefix(len(doc_shingles))
            rare.append(doc_shingles[doc_ranks < 0][:prefix_length])
            n_needed = prefix_length - len(rare[-1]) - (min_shared - 1)
            buckets.append(
                bucket_ids[np.sort(doc_ranks[doc_ranks >= 0])[: max(n_needed, 0)]]
            )
            n_droppable.append(max(-n_needed, 0))
            n_close.append(max(rule.close_prefix(len(doc_shingles)) - len(rare[-1]), 0))
        columns = {
            "id": batch["id"],
            "size": sizes,
            "digest": [xxhash.xxh3_128_digest(doc_shingles) for doc_shingles in sets],
            "rare": to_list_array(rare, pa.int64()),
            "spare": n_droppable,
            "buckets": to_list_array(buckets, pa.int64()),
            "n_close": pa.array(n_close, pa.int32()),
        }
        return pa.table(columns)

    close_buckets = array_distinct(F.slice("buckets", 1, "n_close"))
    profiles = map_text_batches(profile_batch, documents, _PROFILE)
    return profiles.withColumns(
        {"buckets": array_distinct("buckets"), "close": close_buckets}
    )


def _group_equal_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per id, with the ``first`` id that has the same set and a ``copies`` count."""
    aggs = [
        first(name).alias(name)
        for name in ("size", "digest", "spare", "buckets", "close")
    ]
    documents = profiles.groupBy("id").agg(*aggs, count("*").alias("n_rows"))
    groups = documents.filter("size > 0").groupBy("digest")
    digest_counts = groups.agg(F.min("id").alias("first"), count("*").alias("copies"))
    set_groups = join_lookup(
        documents, digest_counts.filter("copies > 1"), ["digest"], "left"
    )
    defaults = {"first": coalesce("first", "id"), "copies": coalesce("copies", lit(1))}
    return set_groups.withColumns(defaults).drop("digest")


def _assign_buckets(
    profiles: DataFrame, distinct: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Materialize a row for each ``distinct`` set and each ``bucket`` where it may have a link."""
    window = Window.partitionBy("shingle")
    shared = (
        profiles.select("id", explode("rare").alias("shingle"))
        .withColumns({"n": count("*").over(window), "holder": F.min("id").over(window)})
        .filter("n > 1")
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("n", "shingle", "holder"))).holder.alias(
                "led"
            )
        )
    )
    required = F.slice(
        "led", 1, greatest(F.size("led") - col("spare"), lit(0)).cast("int")
    )
    is_close = array_contains("led", col("bucket")) | array_contains(
        "close", col("bucket")
    )
    flags = when(is_close, 0).otherwise(_DISTANT).alias("marks")
    members = (
        distinct.join(shared, "id", "left")
        .withColumn("led", array_distinct(coalesce(required, array())))
        .withColumn("bucket", explode(array_union("buckets", "led")))
        .select("id", "size", "copies", "bucket", flags)
    )
    members_with_totals = with_group_totals(
        members,
        ["bucket"],
        n_members=count("*"),
        n_close=count_if(col("marks") == 0),
        n_hands=_fractional_partition_count(
            lit(True), rule.hand_documents, rule.block_shingles
        ),
    )
    return scratch_table(members_with_totals.filter("n_members > 1 AND n_close > 0"))


def _fractional_partition_count(
    condition: Column, max_documents: int, max_shingles: int
) -> Column:
    """Aggregate the unrounded number of partitions that matching rows need under these limits."""
    partition_share = greatest(lit(1 / max_documents), col("size") / max_shingles)
    return F.sum(when(condition, partition_share).otherwise(0))


def _build_shingle_sets(
    documents: DataFrame, members: DataFrame, rule: JaccardConfig
) -> DataFrame:
    def shingle_texts(texts: pa.Array) -> pa.Array:
        return to_list_array(shingle_sets(texts, rule.width), pa.int64())

    candidates = join_lookup(
        documents, members.select("id", "copies").distinct(), ["id"]
    )
    shingles = apply_text_udf(shingle_texts, "text", "array<long>").alias("shingles")
    return one_per_key(candidates, "id").select("id", "copies", shingles)


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Assign a small bucket to one tile, and each member of a larger bucket to two random tiles."""
    n_tiles = ceil("n_hands")

    def assign_tile(round_id: Column) -> Column:
        block = round_id * n_tiles + pmod(xxhash64("id", "bucket", round_id), n_tiles)
        return _tile_struct(block, block)

    tiles = transform(sequence(lit(0), (n_tiles > 1).cast("int")), assign_tile)
    return members.withColumns({"tiles": tiles, "is_complete": n_tiles == 1})


def _filter_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, and flag the largest component as ``_SETTLED``."""
    labelled = join_materialized(
        members, components.toDF("id", "component"), ["id"], "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "id"))
    largest = F.max(struct("count", "component"))["component"]
    unresolved = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(when(count("*") > 1, largest).alias("largest"))
        .dropna()
    )
    flag = when(col("component") == col("largest"), _SETTLED).otherwise(0)
    return join_lookup(labelled, unresolved, ["bucket"]).withColumn(
        "marks", col("marks") + flag
    )


def _assign_all_pairs_tiles(members: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Assign tiles so that each pair in a bucket is compared in one, unless it shares a flag."""
    flags = col("marks")
    n_blocks = col("n_blocks")
    masks = range(_N_MARKINGS)
    n_small_blocks, n_full_blocks = (
        [
            _fractional_partition_count(flags == mask, limit, rule.block_shingles)
            for mask in masks
        ]
        for limit in (rule.hand_documents, rule.block_documents)
    )

    def count_blocks(mask: int) -> Column:
        """Count blocks, shrinking them for parallelism if the other side is cheap to replicate."""
        n_other = sum(n_small_blocks[other] for other in masks if not other & mask)
        return ceil(
            greatest(
                n_full_blocks[mask], n_small_blocks[mask] / greatest(n_other, lit(1))
            )
        )

    def list_candidate_blocks(n: Column, mask: Column) -> Column:
        block_ids = sequence(mask, n * _N_MARKINGS - 1, lit(_N_MARKINGS))
        return when((n > 0) & (flags.bitwiseAND(mask) == 0), block_ids).otherwise(
            array()
        )

    counts = members.groupBy("bucket").agg(
        array(*map(count_blocks, masks)).alias("n_blocks")
    )
    block = pmod(xxhash64("id"), n_blocks[flags]) * _N_MARKINGS + flags
    candidate_blocks = flatten(transform(n_blocks, list_candidate_blocks))
    tiles = transform(candidate_blocks, lambda other: _tile_struct(block, other))
    assignment_cols = {"tiles": tiles, "is_complete": lit(True)}
    return join_lookup(members, counts, ["bucket"]).withColumns(assignment_cols)


def _tile_struct(block: Column, other: Column) -> Column:
    low = least(block, other)
    high = greatest(block, other)
    return struct(low.alias("low"), high.alias("high"), block.alias("block"))


def _components_from_links(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("id AS a", "root AS b"))


def _multiply(sets: DataFrame, seats: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Return each tile's linked documents, with their link count and component ``root`` in it."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("id", "copies", "block")
        )
        sets, earlier, close = (
            tile[n].combine_chunks() for n in ("shingles", "earlier", "close")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)

        # A pair that is a candidate in several buckets is counted only in the first.
        is_link = (left[:, None] < right) | (low != high)
        if len(close.flatten()):
            is_link &= intersection_sizes(close.take(left), earlier.take(right)) == 0
            is_link &= intersection_sizes(earlier.take(left), close.take(right)) == 0
        if is_link.any():
            sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
            overlap = intersection_sizes(sets.take(left), sets.take(right))
            union = np.add.outer(sizes[left], sizes[right]) - overlap
            is_link &= 100 * overlap >= rule.percent * union

        src, dst = (
            side[indices] for side, indices in zip((left, right), np.nonzero(is_link))
        )
        n_links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
            dst, copies[src], len(ids)
        )
        roots = ids[label_components(len(ids), src, dst)]
        result = pa.table(
            {"id": ids, "root": roots, "n_links": n_links.astype(np.int64)}
        )
        return result.filter(n_links > 0)

    assignments = collect_list(struct("bucket", "marks", "is_complete", "tiles")).alias(
        "seats"
    )
    earlier = F.filter("seats", lambda x: x.is_complete & (x.bucket < col("bucket")))
    close = F.filter(earlier, lambda x: x.marks.bitwiseAND(_DISTANT) == 0)
    earlier_bucket_cols = earlier.bucket.alias("earlier"), close.bucket.alias("close")
    return scratch_table(
        join_lookup(sets, seats.groupBy("id").agg(assignments), ["id"])
        .select("*", inline("seats"))
        .select(*sets.columns, "bucket", *earlier_bucket_cols, inline("tiles"))
        .groupBy("bucket", "low", "high")
        .applyInArrow(multiply_tile, "id long, root long, n_links long")
    )
