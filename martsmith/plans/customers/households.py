"""Household resolution: group customers who are connected by shared delivery addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from martsmith.operators.graph import connected_components
from martsmith.operators.joins import join_dimension
from martsmith.session import materialize


def resolve_households(order_lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each customer with their household's ID (its lowest customer ID), size and address count."""
    delivery_address = when(col("delivery"), col("add_id")).alias("add_id")
    customer_addresses = materialize(
        order_lines.filter(col("cust_id").isNotNull())
        .select("cust_id", delivery_address)
        .distinct(),
        "ties",
    )
    delivery_pairs = customer_addresses.filter(col("add_id").isNotNull())
    # Link each address's customers to its lowest customer ID to connect them without generating all pairs.
    representatives = (
        delivery_pairs.groupBy("add_id")
        .agg(F.min("cust_id").alias("host"))
        .join(addresses, "add_id", "left_semi")
    )
    representatives = materialize(representatives, "hosts")
    edges = join_dimension(delivery_pairs, representatives, "add_id", "inner").select(
        "cust_id", "host"
    )

    members = (
        customer_addresses.select("cust_id", lit(0).alias("addresses"))
        .unionByName(
            representatives.select(
                col("host").alias("cust_id"), lit(1).alias("addresses")
            )
        )
        .unionByName(
            connected_components(edges).toDF("cust_id", "component"),
            allowMissingColumns=True,
        )
        .groupBy("cust_id")
        .agg(
            F.sum("addresses").alias("addresses"),
            coalesce(F.max("component"), "cust_id").alias("component"),
        )
    )
    members = materialize(members, "members")
    household_stats = members.groupBy("component").agg(
        F.min("cust_id").alias("household_id"),
        count("*").alias("household_size"),
        F.sum("addresses").alias("address_count"),
    )
    return join_dimension(
        members.select("cust_id", "component"), household_stats, "component", "inner"
    ).drop("component")
