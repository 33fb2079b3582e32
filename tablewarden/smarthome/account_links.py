"""Resolve chains of account key changes, and find accounts connected by shared users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import is_true
from tablewarden.functions.statements import assigns
from tablewarden.operators.graphs import connected_components, resolve_move_chains
from tablewarden.operators.relational import lookup, semi_join
from tablewarden.plans.staging import stage
from tablewarden.smarthome.inputs import read_inputs
from tablewarden.smarthome.model import ACCOUNT_FRAGMENTS
from tablewarden.smarthome.registry import job


@job
def rekey_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve successive key changes to each account's final ID.

    The resulting mapping applies an entire feed of key changes to a child table in one join.
    """
    accounts, changes = read_inputs(spark, data_dir, "account", "account_change")
    key_changes = changes.filter(assigns("account_id")).selectExpr(
        "seq AS at", "account_id AS source", "new_account_id AS target"
    )
    resolved = resolve_move_chains(
        stage(key_changes.dropna().distinct())
    ).withColumnRenamed("source", "account_id")
    return accounts.join(resolved, "account_id", "left").selectExpr(
        "account_id",
        "coalesce(target, account_id) AS final_account_id",
        "coalesce(hops, 0) AS move_count",
        "last_at AS last_seq",
    )


@job
def account_sharing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts sharing users, and flag those spanning both fragments.

    Each of a user's accounts is linked to the one with the lowest ID. This gives the same
    components as linking all pairs, with only one edge per membership.
    """
    accounts, memberships = read_inputs(spark, data_dir, "account", "account_user")
    valid_memberships = semi_join(
        memberships.dropna(), accounts, "account_id", unique=True
    )
    min_ids = valid_memberships.groupBy("user_id").agg(F.min("account_id").alias("a"))
    edges = lookup(valid_memberships, min_ids, "user_id", "inner").selectExpr(
        "a", "account_id AS b"
    )
    labels = connected_components(edges).withColumnRenamed("node", "account_id")
    labelled = stage(
        accounts.join(labels, "account_id", "left").select(
            "account_id",
            F.coalesce("label", "account_id").alias("label"),
            ACCOUNT_FRAGMENTS.label().alias("fragment"),
        )
    )
    components = labelled.groupBy("label").agg(
        F.min("account_id").alias("component_id"),
        F.count("*").alias("component_size"),
        is_true(F.min("fragment") != F.max("fragment")).alias("spans_fragments"),
    )
    return lookup(labelled, components, "label", "inner").drop("label", "fragment")
