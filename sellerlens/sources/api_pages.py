"""Landed API pages: parse JSON bodies and flatten them into typed catalogue,
acceptance, campaign and product tables.

A body counts as valid when it is one strict JSON value as a whole and has the container
its endpoint promises. Fields are read one by one, so a field of an unexpected type is
NULL and costs neither its row nor its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.columns import org_label
from sellerlens.functions.rules import NO_MANAGER

# Fields that each endpoint's rows have, and where its list or object lies.
ITEM_FIELDS: dict[str, dict[str, str]] = {
    "wb_cards": {"nmID": "bigint", "vendorCode": "string", "subjectName": "string", "brand": "string", "title": "string",
                 "createdAt": "string", "updatedAt": "string", "tags": "array<variant>"},
    "wb_acceptance": {"nmID": "bigint", "total": "double", "giCreateDate": "string"},
    "wb_adverts": {"advertId": "bigint", "type": "int", "status": "int", "changeTime": "string"},
    "oz_product_list": {"product_id": "bigint", "offer_id": "string"},
    "oz_product_info": {"name": "string", "sku": "bigint"},
}
CONTAINERS = {"wb_cards": "$.cards", "wb_acceptance": "$.report", "wb_adverts": "$.adverts",
              "oz_product_list": "$.result.items", "oz_product_info": "$.result"}


def _fields(item: Column, endpoint: str) -> Column:
    return F.struct(*[F.try_variant_get(item, f"$.{name}", kind).alias(name) for name, kind in ITEM_FIELDS[endpoint].items()])


def parse_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with a struct ``parsed``: the container of the page's endpoint, an array of rows
    or one row for a product detail, in a field of the endpoint's name, NULL when the body is
    not valid; and the ``product_id`` at the body's top level. Every body is parsed once, so
    write the result where several tables are made of it."""
    # Inside brackets, text after the closing brace makes the whole invalid or a second element.
    p = pages.withColumn("_body", F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]"))))
    p = p.withColumn("_body", F.when(F.try_variant_get("_body", "$[1]", "variant").isNull(), F.try_variant_get("_body", "$[0]", "variant")))

    def container(endpoint: str) -> Column:
        if endpoint == "oz_product_info":
            found = F.try_variant_get("_body", CONTAINERS[endpoint], "variant")
            items = F.when(F.schema_of_variant(found).startswith("OBJECT"), _fields(found, endpoint))
        else:
            items = F.transform(F.try_variant_get("_body", CONTAINERS[endpoint], "array<variant>"), lambda x: _fields(x, endpoint))
        return F.when(F.col("endpoint") == endpoint, items).alias(endpoint)

    product = F.try_variant_get("_body", "$.product_id", "bigint").alias("product_id")
    return p.withColumn("parsed", F.struct(*[container(e) for e in CONTAINERS], product)).drop("_body")


def _parsed(pages: DataFrame) -> DataFrame:
    return pages if "parsed" in pages.columns else parse_pages(pages)


def parse_body(pages: DataFrame, endpoint: str) -> DataFrame:
    """Pages of one endpoint, parsed before or not, with their container in column ``items``."""
    return _parsed(pages.filter(F.col("endpoint") == endpoint)).withColumn("items", F.col(f"parsed.{endpoint}"))


def flatten_wb_cards(pages: DataFrame) -> DataFrame:
    """One row per card of every valid card page (a page fetched twice yields its cards
    twice); the manager is the first tag's name, or the no-manager label."""
    p = parse_body(pages, "wb_cards")
    cards = p.select("page_id", "organization_id", F.explode("items").alias("c"))
    first_tag = F.get(F.col("c.tags"), 0)
    manager = F.when(F.size("c.tags") > 0, F.try_variant_get(first_tag, "$.name", "string")).otherwise(F.lit(NO_MANAGER))
    return cards.select(
        "page_id",
        org_label("organization_id").alias("organization"),
        F.col("c.nmID").alias("nm_id"),
        F.col("c.vendorCode").alias("vendor_code"),
        F.col("c.subjectName").alias("subject"),
        F.col("c.brand").alias("brand"),
        F.col("c.title").alias("title"),
        manager.alias("manager"),
        F.col("c.createdAt").alias("created_at"),
        F.col("c.updatedAt").alias("updated_at"),
    )


def flatten_wb_acceptance(pages: DataFrame) -> DataFrame:
    """One row per entry of every valid paid-acceptance report page."""
    p = parse_body(pages, "wb_acceptance")
    rows = p.select("page_id", "organization_id", F.explode("items").alias("r"))
    return rows.select(
        "page_id", "organization_id",
        F.col("r.nmID").alias("nm_id"),
        F.col("r.total").cast("double").alias("total"),
        F.try_to_date(F.col("r.giCreateDate"), "yyyy-MM-dd").alias("gi_create_date"),
    )


def flatten_wb_adverts(pages: DataFrame) -> DataFrame:
    """Campaign list: one row per listed campaign with the page's organisation."""
    p = parse_body(pages, "wb_adverts")
    rows = p.select("organization_id", F.explode("items").alias("a"))
    return rows.select(
        F.col("a.advertId").alias("external_id"), "organization_id",
        F.col("a.type").alias("type"), F.col("a.status").alias("status"),
        F.col("a.changeTime").alias("change_time"),
    )


def oz_listed_products(pages: DataFrame) -> DataFrame:
    p = parse_body(pages, "oz_product_list")
    rows = p.select("organization_id", F.explode("items").alias("i"))
    return rows.select("organization_id", F.col("i.product_id").alias("product_id"),
                       F.col("i.offer_id").alias("seller_article"))


def oz_detail_pages(pages: DataFrame) -> DataFrame:
    """One row per detail page that names its product.

    The product id is read from the body's top level even when the rest of the body
    is broken; name and sku come from ``result`` only when the whole body is valid
    and ``result`` is an object.
    """
    p = parse_body(pages, "oz_product_info")
    pid = F.coalesce("parsed.product_id", F.get_json_object("body", "$.product_id").try_cast("bigint"))
    return p.select("organization_id", pid.alias("product_id"), "page_id", F.col("items.name").alias("name"),
                    F.col("items.sku").alias("sku")).filter(F.col("product_id").isNotNull())


def join_oz_products(listed: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Listed products with name and sku of their latest detail page: the one with the
    greatest page_id, chosen with a ``max_by`` aggregate rather than a window."""
    keys = ["organization_id", "product_id"]
    details = detail_pages.groupBy(*keys).agg(F.max_by(F.struct("name", "sku"), "page_id").alias("d"))
    return listed.join(details, keys, "left").select(
        "organization_id", org_label("organization_id").alias("organization"), "product_id",
        "seller_article", F.col("d.name").alias("name"), F.col("d.sku").alias("sku"),
    )


def flatten_oz_products(pages: DataFrame) -> DataFrame:
    """Each listed OZ product with its seller article and, from its latest detail page,
    name and OZ sku (NULL when the detail is missing or malformed)."""
    return join_oz_products(oz_listed_products(pages), oz_detail_pages(pages))


def page_status(pages: DataFrame) -> DataFrame:
    """Per page: ``ok`` when the body is valid JSON of its endpoint's shape, else
    ``quarantined``; ``items`` is the list length of ok list pages, 1 for an ok product
    detail, 0 otherwise. Unknown endpoints are quarantined."""
    of_endpoint = lambda value: F.coalesce(*[F.when(F.col(f"parsed.{e}").isNotNull(), value(e)) for e in CONTAINERS])
    n = of_endpoint(lambda e: F.lit(1) if e == "oz_product_info" else F.size(f"parsed.{e}"))
    return _parsed(pages).select("page_id", "endpoint", F.when(n.isNull(), "quarantined").otherwise("ok").alias("status"),
                                 F.coalesce(n, F.lit(0)).cast("int").alias("items"))
