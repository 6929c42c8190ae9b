"""Product catalogues: the distinct WB card catalogue with subcategories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.columns import classify_keywords

CATALOG_KEYS = ["organization", "nm_id", "vendor_code", "title", "subject", "manager"]


def wb_card_catalog(cards: DataFrame) -> DataFrame:
    """Distinct (organisation, nm_id, vendor code, title, subject, manager) with a
    subcategory from the ordered keyword rules; a NULL in any key drops the row."""
    return (
        cards.select(*CATALOG_KEYS)
        .dropna(subset=CATALOG_KEYS)
        .distinct()
        .withColumn("subcategory", classify_keywords("title", "subject"))
    )


def catalog_per_product(catalog: DataFrame) -> DataFrame:
    """One catalogue row per nm_id: the smallest subcategory and its subject."""
    return catalog.groupBy("nm_id").agg(F.min(F.struct("subcategory", "subject")).alias("c")).select(
        "nm_id", F.col("c.subject").alias("subject"), F.col("c.subcategory").alias("subcategory")
    )


def supplier_articles(market_articles: DataFrame, supplier_products: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Distinct (supplier_name, sku, marketplace) for products that have a supplier article.

    A product sold nowhere keeps its supplier with NULL sku and marketplace, and a supplier
    that is not in ``counterparties`` has a NULL name. The sku is text.
    """
    delivered = supplier_products.filter("supplier_article <> ''").select("product_id", "counterparty_id").distinct()
    sold = market_articles.filter("product_id IS NOT NULL").distinct()
    named = delivered.join(counterparties, "counterparty_id", "left").join(sold, "product_id", "left")
    return named.select(F.col("name").alias("supplier_name"), F.col("marketplace_article").cast("string").alias("sku"), "marketplace").distinct()
