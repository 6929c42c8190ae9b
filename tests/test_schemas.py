"""Output columns and types of the fixed-shape queries that have no check SQL."""

import pytest

from sellerlens.plans import demand, scoring, streams
from tests.conftest import data_dir

EXPECTED = {
    "welch_rule_tests": (scoring.welch_rule_tests,
                         "population string, rule string, value0 int, value1 int, n0 bigint, n1 bigint, mean0 double, "
                         "mean1 double, t double, df double, p_value double"),
    "kruskal_rule_tests": (scoring.kruskal_rule_tests,
                           "population string, rule string, num_categories int, n bigint, h double, p_value double"),
    "rule_screening_report": (scoring.rule_screening_report,
                              "population string, rule string, num_categories int, test string, statistic double, "
                              "p_value double, significant boolean, rank int"),
    "pacf": (demand.pacf, "series string, lag int, pacf double, band double"),
    "adf_test": (demand.adf_test, "series string, statistic double, p_value double, used_lag int, n_obs bigint"),
    "wb_stock_daily_stream": (streams.wb_stock_daily_stream,
                              "day date, nm_id bigint, subject string, organization string, warehouse_name string, "
                              "quantity bigint, quantity_full bigint, in_way_from_client bigint, in_way_to_client bigint, "
                              "effective_stock double"),
}


def _parse(ddl):
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_columns_and_types(spark, name):
    fn, ddl = EXPECTED[name]
    df = fn(spark, data_dir("sf0.001"))
    assert [(n, t) for n, t in df.dtypes] == _parse(ddl)
    assert df.count() >= 0
