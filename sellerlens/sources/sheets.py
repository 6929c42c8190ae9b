"""Spreadsheet exports as people keep them: columns found by header, in any order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.columns import parse_day_first
from sellerlens.sources.sinks import overwrite_table


@dataclass(frozen=True)
class Sheet:
    """``columns`` maps each header to a column name and type; ``amount`` is summed in reports."""

    columns: dict[str, tuple[str, str]]
    amount: str


_SPEND = {"Дата выхода": ("run_date", "date"), "артикул": ("sku", "bigint"), "Цена": ("amount", "double")}

SHEETS = {
    "wb_reports": Sheet({
        "Дата начала": ("week_start", "date"), "Дата конца": ("week_end", "date"), "ИП": ("organization", "string"),
        "Транзит": ("transit", "double"), "Реклама ВБ": ("wb_ads", "double"), "Стоимость платной приемки": ("intake", "double"),
        "Стоимость хранения": ("storage", "double"), "Продвижение": ("promotion", "double"), "Медиа": ("media", "double")}, "storage"),
    "external_ads": Sheet(_SPEND, "amount"),
    "bloggers": Sheet(_SPEND, "amount"),
    "giveaways": Sheet({"дата выплаты": ("run_date", "date"), "артикул": ("sku", "bigint"), "сумма+комис.": ("amount", "double")}, "amount"),
    "oz_ads": Sheet({"organization": ("organization", "string"), "date": ("run_date", "date"), "SKU": ("sku", "bigint"),
                     "internal_ads_sum": ("amount", "double")}, "amount"),
    "oz_accruals": Sheet({
        "Дата начисления": ("accrual_date", "date"), "Тип начисления": ("accrual_type", "string"), "Группа услуг": ("service_group", "string"),
        "Артикул": ("article", "string"), "Организация": ("organization", "string"), "SKU": ("sku", "bigint"),
        "Количество": ("quantity", "bigint"), "Сумма итого, руб": ("amount", "double")}, "amount"),
    "oz_costs": Sheet({
        "Менеджер": ("manager", "string"), "Артикул продавца": ("seller_article", "string"), "Артикул по цветам": ("colour_article", "string"),
        "Артикул озон": ("oz_sku", "bigint"), "Себестоимость": ("cost", "double"), "Честный знак": ("marking_fee", "double")}, "cost"),
}

#: How the exports are quoted; spaces around a value belong to it.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def load_sheet(spark: SparkSession, path: str, sheet: Sheet) -> DataFrame:
    """One export as a typed table. A cell that does not fit its type becomes NULL and keeps
    its row; other columns are left out. A missing header fails the load and is named."""
    raw = spark.read.options(**CSV).csv(path)
    missing = [h for h in sheet.columns if h not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the headers {missing}; it has {raw.columns}")

    def cell(header: str, kind: str) -> F.Column:
        text = F.col(f"`{header}`")
        return parse_day_first(text) if kind == "date" else text.try_cast(kind)

    return raw.select(*[cell(header, kind).alias(name) for header, (name, kind) in sheet.columns.items()])


def load_sheet_exports(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load every export of SHEETS from ``<folder>/<name>.csv`` into the table
    ``<out_dir>/<name>``; one row per export with its loaded rows and summed amount. All
    headers are checked before anything is written."""
    tables = {name: load_sheet(spark, f"{folder}/{name}.csv", sheet) for name, sheet in SHEETS.items()}
    summary = None
    for name, table in tables.items():
        overwrite_table(table, f"{out_dir}/{name}")
        written = spark.read.schema(table.schema).parquet(f"{out_dir}/{name}")
        row = written.agg(F.count("*").alias("rows"), F.coalesce(F.sum(SHEETS[name].amount), F.lit(0.0)).alias("amount"))
        row = row.select(F.lit(name).alias("sheet"), "rows", "amount")
        summary = row if summary is None else summary.unionByName(row)
    return summary
