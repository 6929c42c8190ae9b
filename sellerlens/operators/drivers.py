"""How price and advertising move daily net sales, apart from products and days.

Least squares with a constant for every product and every date. Products are many, so
their constants are removed where their rows lie, by subtracting each product's means.
Dates are few (the calendar bounds them), so theirs are solved for: partitions add up, per
subcategory and day, one vector with the day's sums and how its products spread over the
other days. Those vectors are all that leaves the data, whatever the number of products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.session import ship_package

DRIVERS = ("price", "ad")
#: Net units first, then what explains them.
MEASURES = ["units", *DRIVERS]
#: A driver counts as determined if this share of its variation is left without the constants.
LEAST_SHARE = 1e-10
RESULT = ("subcategory string, rows bigint, skus bigint, dates bigint, price_effect double, ad_effect double, "
          "price_error double, ad_error double")


def _day_vectors(days: int):
    """Batches of products, sorted by subcategory, to one row per subcategory and day."""
    m = len(MEASURES)

    def rows(subcategory, sums: np.ndarray) -> pd.DataFrame:
        used = np.flatnonzero(sums[:, 0])
        return pd.DataFrame({"subcategory": [subcategory] * len(used), "day": used, "sums": list(sums[used])})

    def run(batches):
        current, sums = None, None
        for batch in batches:
            for subcategory, at, *values in zip(batch["subcategory"], batch["day"], *[batch[c] for c in MEASURES]):
                if sums is None or subcategory != current:
                    if sums is not None:
                        yield rows(current, sums)
                    current, sums = subcategory, np.zeros((days, 1 + m + m * m + m + days))
                z = np.column_stack(values)
                level = z[0]  # subtracted first, so that large constant values leave no rounding error
                inner = z - level - (z - level).mean(axis=0)
                products = (inner[:, :, None] * inner[:, None, :]).reshape(len(z), m * m)
                sums[at, : 1 + m + m * m + m] += np.column_stack([np.ones(len(z)), inner, products, z * z])
                sums[np.ix_(at, 1 + m + m * m + m + at)] += 1.0 / len(z)
        if sums is not None:
            yield rows(current, sums)

    return run


def solve_drivers(sums: np.ndarray, days: np.ndarray) -> tuple:
    """Rows, products, dates, effects and their errors from the summed vectors of ``days``."""
    m = len(MEASURES)
    n, inner, products, squares, shared = np.split(sums, np.cumsum([1, m, m * m, m]), axis=1)
    shared = shared[:, days]
    rows, skus, dates = round(n.sum()), round(np.trace(shared)), len(days)  # each product adds 1 to the trace
    within = products.sum(axis=0).reshape(m, m)
    left = within - inner.T @ np.linalg.pinv(np.diag(n[:, 0]) - shared, rcond=1e-10, hermitian=True) @ inner
    xx, xy, free = left[1:, 1:], left[1:, 0], rows - skus - dates - 1
    spread = np.diag(xx)
    known = (spread > LEAST_SHARE * np.diag(within)[1:]) & (spread > 1e-20 * squares.sum(axis=0)[1:])
    if free <= 0 or not known.all() or np.linalg.det(xx / np.sqrt(np.outer(spread, spread))) <= LEAST_SHARE:
        return rows, skus, dates, None, None, None, None
    inverse = np.linalg.inv(xx)
    effects = inverse @ xy
    residual = max(left[0, 0] - effects @ xy, 0.0)
    return rows, skus, dates, *effects, *np.sqrt(np.diag(inverse) * residual / free)


def demand_drivers(sales: DataFrame) -> DataFrame:
    """Per subcategory: net units a day per thousand roubles of price and of advertising, with
    ordinary standard errors. NULL where the rows do not determine both effects.

    Rows equal in (date, sku) are copies, so one is kept; rows without a price are left out.
    """
    thousand = lambda c: F.col(c).cast("double") / 1000
    rows = sales.dropDuplicates(["date", "sku"]).filter("price IS NOT NULL")
    first, last = sales.agg(F.min("date"), F.max("date")).first()
    days = 0 if first is None else (last - first).days + 1
    cells = F.struct(F.datediff("date", F.lit(first).cast("date")).alias("day"), (F.col("sales_count") - F.col("return_count")).cast("double").alias("units"),
                     thousand("price").alias("price"), thousand("ad_cost_sum").alias("ad"))
    products = rows.groupBy("subcategory", "sku").agg(F.collect_list(cells).alias("c"))  # a product has a row a day at most
    products = products.select("subcategory", *[F.col(f"c.{c}").alias(c) for c in ("day", *MEASURES)]).sortWithinPartitions("subcategory")
    ship_package(sales.sparkSession)
    vectors = products.mapInPandas(_day_vectors(days), "subcategory string, day int, sums array<double>")
    vectors = vectors.groupBy("subcategory", "day").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))

    def solved(one: pd.DataFrame) -> pd.DataFrame:
        # The day itself, counted after the sums of measures, is where its column of shared products lies.
        found = solve_drivers(np.stack(one["sums"].to_numpy()), one["day"].to_numpy())
        return pd.DataFrame([(one["subcategory"].iloc[0], *found)], columns=[c.split()[0] for c in RESULT.split(", ")])

    return vectors.groupBy("subcategory").applyInPandas(solved, RESULT)
