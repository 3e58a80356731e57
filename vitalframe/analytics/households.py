"""Household detection: group accounts that received the same measurements from a shared scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.operators.components import find_connected_components
from vitalframe.operators.merge import union_by_name
from vitalframe.operators.skew import salted_join, adaptive_skew_join, tiled_join
from vitalframe.schemas import WEIGHT
from vitalframe.sources.scratch import materialize
from vitalframe.sources.tables import read_table

# Accounts that share a measurement form a group. Above this size, links are counted without
# enumerating account pairs.
MAX_SMALL_GROUP_SIZE = 16


def find_shared_measurements(weigh_ins: DataFrame) -> DataFrame:
    """Return ``measurement, user_id, size, first_user`` for measurements shared across accounts."""
    key_columns = ["grpid", "measured_at"]
    measurements = weigh_ins.filter(F.col("grpid").isNotNull()).select(
        *key_columns, "user_id"
    )
    # Nearly all measurements occur only once, so filter those out first with a plain count.
    duplicate_keys = (
        measurements.groupBy(*key_columns).count().filter(F.col("count") > 1)
    )
    memberships = adaptive_skew_join(
        measurements, duplicate_keys, key_columns, "semi"
    ).distinct()
    shared_groups = (
        memberships.groupBy(*key_columns)
        .agg(F.count("*").alias("size"), F.min("user_id").alias("first_user"))
        .filter(F.col("size") > 1)
    )
    return adaptive_skew_join(memberships, shared_groups, key_columns).select(
        F.struct(*key_columns).alias("measurement"), "user_id", "size", "first_user"
    )


def count_direct_links(
    memberships: DataFrame, max_family_size: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return ``user_id, direct_links``, the exact count of other accounts sharing a measurement.

    Groups of up to ``max_family_size`` accounts are exploded into pairs. Larger groups would
    produce too many pairs and are counted separately.
    """
    is_small_group = F.col("size") <= max_family_size
    small_group_pairs = (
        memberships.filter(is_small_group)
        .groupBy("measurement")
        .agg(F.sort_array(F.collect_list("user_id")).alias("family"))
        .select("family")
        .distinct()
        .select(F.explode("family").alias("user_id"), "family")
        .select(
            "user_id",
            F.explode(F.array_remove("family", F.col("user_id"))).alias("relative"),
        )
        .distinct()
    )
    large_groups = memberships.filter(~is_small_group)
    if large_groups.isEmpty():
        return small_group_pairs.groupBy("user_id").agg(
            F.count("*").alias("direct_links")
        )
    return _count_links_with_large_groups(small_group_pairs, large_groups)


def _count_links_with_large_groups(
    small_group_pairs: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Count each user's direct links as the sum of three disjoint sets of accounts.

    These are the other members of the user's largest group (derived from its size), additional
    members of the user's other large groups (counted per membership signature, the ``circle``
    column), and small-group neighbours that are in neither set.
    """
    signatures = materialize(_compute_membership_signatures(large_groups))
    group_signatures = materialize(
        salted_join(large_groups, signatures, ["user_id"], ["measurement"])
        .groupBy("measurement", "size", "circle", "largest")
        .agg(F.count("*").alias("circle_size"))
    )
    other_signatures = group_signatures.selectExpr(
        "measurement", "circle AS other_circle", "circle_size AS links"
    )

    def exclude_largest_group(pairs: DataFrame) -> DataFrame:
        membership_keys = other_signatures.selectExpr(
            "measurement AS largest", "other_circle"
        )
        return pairs.join(membership_keys, ["largest", "other_circle"], "left_anti")

    is_largest = F.col("measurement") == F.col("largest")
    other_group_links = materialize(
        exclude_largest_group(
            tiled_join(
                other_signatures, group_signatures.filter(~is_largest), ["measurement"]
            )
        )
        .select("circle", "other_circle", "links")
        .distinct()
    )
    largest_group_links = group_signatures.filter(is_largest).selectExpr(
        "circle", "size - 1 AS links"
    )
    links_per_signature = (
        union_by_name([largest_group_links, other_group_links])
        .groupBy("circle")
        .agg(F.sum("links").alias("links"))
    )

    small_group_pairs = salted_join(
        small_group_pairs, signatures, ["user_id"], ["relative"], "left"
    )
    neighbour_signatures = signatures.selectExpr(
        "user_id AS relative", "circle AS other_circle"
    )
    small_group_pairs = salted_join(
        small_group_pairs, neighbour_signatures, ["relative"], ["user_id"], "left"
    )
    small_group_only_pairs = exclude_largest_group(small_group_pairs).join(
        other_group_links, ["circle", "other_circle"], "left_anti"
    )
    link_counts = union_by_name(
        [
            salted_join(
                signatures, links_per_signature, ["circle"], ["user_id"]
            ).select("user_id", "links"),
            small_group_only_pairs.select("user_id", F.lit(1).alias("links")),
        ]
    )
    return link_counts.groupBy("user_id").agg(F.sum("links").alias("direct_links"))


def _compute_membership_signatures(large_groups: DataFrame) -> DataFrame:
    """Return each user's membership signature (``circle``) and largest group (``largest``).

    Users in exactly the same large groups share a signature. It is a 128-bit fingerprint of those
    groups, which avoids collecting them into a list.
    """
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "measurement").cast("decimal(38,0)"))
        for seed in (1, 2)
    ]
    return large_groups.groupBy("user_id").agg(
        F.concat_ws(":", *hash_sums).alias("circle"),
        F.max(F.struct("size", "measurement"))["measurement"].alias("largest"),
    )


def assign_households(
    weigh_ins: DataFrame, max_family_size: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return each account's household ID, household size and number of directly linked accounts.

    Linking each account to its group's ``first_user`` connects the group with one edge per account.
    """
    memberships = materialize(find_shared_measurements(weigh_ins))
    components = find_connected_components(
        memberships.select("user_id", "first_user")
    ).toDF("user_id", "household_id")
    household_sizes = components.groupBy("household_id").agg(
        (F.count("*") + 1).alias("household_size")
    )
    accounts = (
        weigh_ins.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .join(count_direct_links(memberships, max_family_size), "user_id", "left")
        .withColumn("household_id", F.coalesce("household_id", "user_id"))
    )
    return (
        salted_join(accounts, household_sizes, ["household_id"], ["user_id"], "left")
        .select("user_id", "household_id", "household_size", "direct_links")
        .fillna({"household_size": 1, "direct_links": 0})
    )


@query
def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share measurements from one scale, directly or transitively.

    Accounts share a measurement if they have the same ``grpid`` and ``measured_at``. The household
    ID is the minimum ``user_id`` in the household.
    """
    return assign_households(read_table(spark, data_dir, WEIGHT.stored))
