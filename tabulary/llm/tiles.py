"""Partition arbitrarily large groups into size-bounded tiles for pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.operators.joins import null_safe_join, broadcast_if_small
from tabulary.scratch import materialise

TILE_KEY = ("group", "low_block", "high_block")


def assign_tiles(members: DataFrame, key: str, capacity: int) -> DataFrame:
    """Explode each member into one row per tile it belongs to, adding `block` and `TILE_KEY`.

    `members` must have `group`, `weight`, `clique` and the `key` column. A group whose total weight
    exceeds `capacity` is hash-partitioned into blocks of about that weight, and a tile is a pair
    of blocks. Each pair of members in a group is compared in exactly one tile: a block paired with
    itself covers the pairs within that block, and any other tile covers only cross-block pairs.

    Members of the same non-null clique need no comparison. The blocks of a group's largest clique
    by weight are therefore not paired with each other, which keeps the cost of a large number of
    duplicates linear.
    """
    clique_weights = members.groupBy("group", "clique").agg(
        F.sum("weight").alias("weight")
    )
    main_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("weight", "clique"))
    )
    main_weight = F.coalesce("main.weight", F.lit(0))
    block_counts = materialise(
        clique_weights.groupBy("group")
        .agg(main_clique.alias("main"), F.sum("weight").alias("total"))
        .where(F.col("total") > capacity)
        .select(
            "group",
            F.col("main.clique").alias("main_clique"),
            F.ceil(main_weight / capacity).alias("main_blocks"),
            F.ceil((F.col("total") - main_weight) / capacity).alias("other_blocks"),
        )
    )
    joined = null_safe_join(
        members, broadcast_if_small(block_counts, block_counts.count()), ["group"]
    )
    joined = joined.fillna({"main_blocks": 0, "other_blocks": 1})

    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    key_hash = F.xxhash64(key)
    in_main = F.col("clique") == F.col("main_clique")
    block = F.when(in_main, other_blocks + F.pmod(key_hash, main_blocks)).otherwise(
        F.pmod(key_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    return (
        joined.where(other_blocks > 0)
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(paired_blocks).alias("partner")
        )
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("partner")
    )
