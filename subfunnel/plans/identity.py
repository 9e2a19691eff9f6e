"""Identity clusters: browser visitors and user accounts linked through signup
sessions, grouped into connected components.

A signup links its user to the visitor of every session row with the signup's session id.
Users who share a visitor are linked to that visitor's smallest user, and the components
of these links among users are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.operators.components import connected_components
from subfunnel.sources.storage import cut_lineage
from subfunnel.sources.tables import Inputs


def identity_edges(inputs: Inputs) -> DataFrame:
    """Distinct (dim_user_key, fullvisitorid) links."""
    signups = inputs.user_signups.where(F.col("sessionid").isNotNull() & F.col("dim_user_key").isNotNull())
    sessions = inputs.web_sessions.where(F.col("fullvisitorid").isNotNull()).select("sessionid", "fullvisitorid")
    return signups.join(sessions, "sessionid").select("dim_user_key", "fullvisitorid").distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """(fullvisitorid, label): the smallest user key in each visitor's component."""
    edges = cut_lineage(edges)
    first = edges.groupBy("fullvisitorid").agg(F.min("dim_user_key").alias("first"))
    clusters = connected_components(edges.join(first, "fullvisitorid").select("dim_user_key", "first"))
    return first.join(clusters, F.col("first") == F.col("node"), "left").select(
        "fullvisitorid", F.coalesce("component", "first").alias("label"))


def visitor_identity_clusters(inputs: Inputs) -> DataFrame:
    """One row per linked visitor: its cluster key (the smallest user key of its
    component) and the numbers of visitors and users in the component."""
    edges = identity_edges(inputs)
    labels = connected_labels(edges)
    user_labels = edges.join(labels, "fullvisitorid").select("dim_user_key", "label").distinct()
    sizes_v = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_visitors"))
    sizes_u = user_labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_users"))
    return labels.join(sizes_v, "label").join(sizes_u, "label").select(
        "fullvisitorid", F.col("label").alias("cluster_key"), "cluster_visitors", "cluster_users"
    )
