"""Group misspellings and case variants of manually entered names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bit_xor,
    coalesce,
    count,
    first,
    length,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from tapstand.functions import column, plain_name
from tapstand.operators.components import MAX_LOCAL_EDGES, connected_components
from tapstand.operators.joins import join_materialized, with_group_totals
from tapstand.operators.selection import drop_null_keys
from tapstand.operators.weights import WEIGHT, aggregate_weights
from tapstand.sources.scratch import checkpoint


def merge_name_variants(
    df: DataFrame, col: str, min_length: int = 6, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return one row per distinct name, with its ``canonical`` spelling and group size.

    Two names match if their normalized forms are equal, or are at edit distance 1 and both at least
    ``min_length`` characters long; in shorter names one edit usually gives a different name. Groups
    are the connected components of these matches. The most frequent name in a group is canonical,
    with ties going to the lexicographically smallest.
    """
    counts = aggregate_weights(drop_null_keys(df, [col]), column(col).alias("name"))
    names = checkpoint(counts.withColumn("form", plain_name("name")))
    edges = build_single_edit_edges(names.filter(length("form") >= min_length), "form")
    components = connected_components(edges, max_local_edges)
    nodes = names.withColumn("node", _digest("form")).drop("form")
    joined = join_materialized(nodes, components, ["node"], "left", salt=F.col("name"))
    grouped = with_group_totals(
        joined.withColumn("group", coalesce("component", "node")),
        ["group"],
        most_used=F.min(struct(-F.col(WEIGHT), "name")),
        group_names=count("*"),
        group_rows=F.sum(WEIGHT),
    )
    return grouped.select(
        F.col("name").alias(col),
        F.col(WEIGHT).alias("n_rows"),
        F.col("most_used.name").alias("canonical"),
        "group_names",
        "group_rows",
    )


def build_single_edit_edges(df: DataFrame, col: str) -> DataFrame:
    """Build digest edges ``(a, b)`` with the same connectivity as all pairs at edit distance 1.

    Each string is bucketed by itself and by each of its single-character deletion variants. Strings
    with the same variant at the same position differ by a substitution, and a variant that is also
    an input string is one deletion from every other string in its bucket. Each string links to only
    one member per bucket, so the edge count scales with total string length rather than with the
    number of pairs. Bucket size is bounded regardless of table size: at most one string per
    position and character.

    Variants are never materialized. A variant's 128-bit hash is the XOR of its (character,
    position) hashes (Zobrist, 1970), which prefix XORs give in time linear in the string's length.
    """
    strings = df.groupBy(_digest(col).alias("node")).agg(
        first(column(col)).alias("text")
    )
    # Position 0 deletes nothing, so it represents the original string.
    chars = posexplode(array_prepend(split("text", ""), "")).alias("position", "letter")
    position = F.col("position")
    by_node = Window.partitionBy("node")

    def deletion_hash(seed: int) -> Column:
        unshifted, shifted = (
            when(F.col("letter") != "", xxhash64(lit(seed), "letter", index)).otherwise(
                0
            )
            for index in (position, position - 1)
        )
        prefix_xor = bit_xor(unshifted.bitwiseXOR(shifted)).over(
            by_node.orderBy(position)
        )
        variant_hash = (
            bit_xor(shifted).over(by_node).bitwiseXOR(prefix_xor).bitwiseXOR(unshifted)
        )
        return when(position > 0, variant_hash).otherwise(
            bit_xor(unshifted).over(by_node)
        )

    bucket_key = array(deletion_hash(1), deletion_hash(2)).alias("file")
    bucketed = strings.select("node", chars).select("node", position, bucket_key)
    by_bucket = Window.partitionBy("file").orderBy("position")
    deletion_match = first(when(F.col("position") == 0, F.col("node"))).over(by_bucket)
    substitution_match = F.min("node").over(Window.partitionBy("file", "position"))
    return (
        bucketed.withColumn("shorter", deletion_match)
        .select(
            F.col("node").alias("a"), coalesce("shorter", substitution_match).alias("b")
        )
        .filter("a != b")
    )


def _digest(col: str) -> Column:
    """Hash a name to a graph node ID, to avoid shuffling a long name once per character."""
    return unhex(sha2(column(col), 256))
