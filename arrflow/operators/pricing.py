"""What customers pay beside the list price of the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrflow.functions.money import TOTAL


def realised_prices(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue after discounts per customer, product and year, as a share of what
    the same volume costs at list price.

    ``clean`` are clean ledger rows; metrics compare exactly and a missing one is
    0. ``catalog`` has each ``product`` once with its ``list_price`` per unit and
    month. Products without a usable price stay, with NULL in the last columns.
    """
    metric = F.col("metric")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(metric == name, F.col("value"))), F.lit(0)).cast(TOTAL).alias(name.lower())

    sums = (clean.where(metric.isin("Revenue", "Volume", "Discount"))
            .groupBy("customer", "product", "year").agg(total("Revenue"), total("Discount"), total("Volume")))
    price = F.col("list_price")
    usable = catalog.select("product", "list_price").where(~F.isnan(price) & (price > 0) & (price < float("inf")))
    listed = F.col("volume").cast("double") * price
    net = (F.col("revenue") + F.col("discount")).cast(TOTAL)
    return sums.join(usable, "product", "left").select(
        "customer", "product", "year", "revenue", "discount", net.alias("net_revenue"), "volume", "list_price",
        listed.alias("list_revenue"), F.when(listed > 0, net.cast("double") / listed).alias("realised_share"))
