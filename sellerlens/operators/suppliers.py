"""What the goods of each supplier earned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIGURES = {"sold_units": "sales_count", "returned_units": "return_count", "revenue": "revenue_spp"}


def unit_costs(wb_unit_costs: DataFrame, oz_unit_costs: DataFrame) -> DataFrame:
    """(channel, sku, cost): mean cost of a unit over the SKU's rows of its channel's cost sheet."""
    def mean(rows: DataFrame, channel: str, sku: str, *parts: str) -> DataFrame:
        cost = sum((F.coalesce(p, F.lit(0.0)) for p in parts), F.lit(0.0))
        return rows.filter(F.col(sku).isNotNull()).groupBy(F.lit(channel).alias("channel"), F.col(sku).cast("string").alias("sku")).agg(F.avg(cost).alias("cost"))

    return mean(wb_unit_costs, "WB", "nm_id", "purchase_price", "packaging", "marking_fee").unionByName(
        mean(oz_unit_costs, "OZ", "oz_sku", "cost", "marking_fee"))


def sku_suppliers(market_articles: DataFrame, supplier_products: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Distinct (channel, sku, supplier) of products with a supplier article. Suppliers go by name."""
    delivered = supplier_products.filter("supplier_article IS NOT NULL").select("product_id", "counterparty_id").distinct()
    named = delivered.join(counterparties.filter("name IS NOT NULL"), "counterparty_id").select("product_id", F.col("name").alias("supplier")).distinct()
    sold = market_articles.select("product_id", F.col("marketplace").alias("channel"), F.col("marketplace_article").cast("string").alias("sku")).distinct()
    return sold.filter("sku <> '0'").join(named, "product_id").select("channel", "sku", "supplier").distinct()


def supplier_results(wb: DataFrame, oz: DataFrame, suppliers: DataFrame, costs: DataFrame) -> DataFrame:
    """Units, revenue and cost of goods per (supplier, channel) from the measures of both channels.

    Several suppliers share a SKU's figures equally, and what has no supplier goes to NULL, so
    each channel's revenue is conserved. Measures are summed per SKU before any join: a SKU
    that stands for everything unassigned is one row there.
    """
    measures = [*FIGURES.values(), "sales_with_return"]
    facts = wb.select(F.lit("WB").alias("channel"), F.col("sku").cast("string"), *measures).unionByName(
        oz.select(F.lit("OZ").alias("channel"), F.col("sku").cast("string"), *measures))
    facts = facts.groupBy("channel", "sku").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("double").alias(m) for m in measures])
    names = suppliers.groupBy("channel", "sku").agg(F.collect_list("supplier").alias("names"))  # those of one SKU
    rows = facts.join(costs, ["channel", "sku"], "left").join(names, ["channel", "sku"], "left")
    goods = F.col("sales_with_return") * F.coalesce("cost", F.lit(0.0))
    shared = rows.select("channel", F.when(F.col("names").isNull(), 1).otherwise(F.size("names")).alias("n"), F.explode_outer("names").alias("supplier"),
                         *[F.col(m).alias(name) for name, m in FIGURES.items()], goods.alias("goods_cost"))
    return shared.groupBy("supplier", "channel").agg(*[F.sum(F.col(c) / F.col("n")).alias(c) for c in (*FIGURES, "goods_cost")])
