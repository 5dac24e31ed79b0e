"""Customer identity across credit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.customers import flatten_reports
from starforge.operators.graph import bipartite_components
from starforge.plans.common import table


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Security codes grouped into people, linked transitively through shared national ID numbers.

    Each code gets its cluster (the smallest code of its connected component)
    and the cluster's size; an unlinked code is its own cluster of size 1.
    """
    flat = flatten_reports(table(spark, folder, "report_records")).where(F.col("security_code").isNotNull())
    nodes = flat.select("security_code").distinct()
    edges = flat.where(F.col("id_number").isNotNull()).select("security_code", "id_number").distinct()
    components = bipartite_components(nodes, edges, "security_code", "id_number")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(
        "security_code", F.col("component").alias("cluster"), "size"
    )
