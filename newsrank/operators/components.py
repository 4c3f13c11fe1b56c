"""Connected components of clients linked through shared articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.operators.graph import connected_components


def client_components(links: DataFrame, max_article_clients: int = 50) -> DataFrame:
    """One row per client of ``links``: the smallest client_id of its
    connected component and the component's size.

    Two clients are connected when they share an article linked to at most
    ``max_article_clients`` clients. Each article links its clients to the
    smallest of them, so no client pairs are ever listed.
    """
    hubs = links.groupBy("article_id").agg(F.min("client_id").alias("hub"), F.count(F.lit(1)).alias("clients"))
    edges = links.join(hubs.where(F.col("clients") <= max_article_clients), "article_id")
    found = connected_components(edges.select(F.col("client_id").alias("a"), F.col("hub").alias("b")))
    clients = links.select("client_id").distinct()
    labels = clients.join(found, clients.client_id == found.node, "left").select(
        "client_id", F.coalesce("component", "client_id").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("client_id", "component", "size")
