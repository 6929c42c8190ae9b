"""Landed pages with odd fields and broken JSON, made up for the tests."""

import datetime as dt

from sellerlens.sources import api_pages

BODIES = {
    1: ('wb_cards', '{"cards": [{"nmID": "x7", "title": "a", "tags": [{"name": "M"}]}, {"nmID": 8, "tags": 3}]}', "ok", 2),
    2: ('wb_cards', "{'cards': []}", "quarantined", 0), 3: ('wb_cards', '{"cards": []} x', "quarantined", 0),
    4: ('wb_cards', '{"cards": []}, {}', "quarantined", 0), 5: ('wb_acceptance', '{"report": [{"nmID": 1, "total": NaN}]}', "quarantined", 0),
    6: ('wb_acceptance', '{"report": [{"nmID": 1, "total": 2.5, "giCreateDate": "2024-13-01"}]}', "ok", 1), 7: ('wb_adverts', '{"adverts": 1}', "quarantined", 0),
    8: ('oz_product_info', '{"product_id": 5, "result": {"name": "n", "sku": "none"}}', "ok", 1), 9: ('oz_product_info', '{"product_id": 5}', "quarantined", 0),
}


def test_an_odd_field_costs_neither_row_nor_page(spark):
    rows = [(k, e, 12, dt.datetime(2024, 1, 1), b) for k, (e, b, _, _) in BODIES.items()]
    pages = spark.createDataFrame(rows, "page_id long, endpoint string, organization_id int, fetched_at timestamp_ntz, body string")
    assert {r.page_id: (r.status, r["items"]) for r in api_pages.page_status(pages).collect()} == {k: v[2:] for k, v in BODIES.items()}
    assert [(r.nm_id, r.title) for r in api_pages.flatten_wb_cards(pages).collect()] == [(None, "a"), (8, None)]
    assert [tuple(r)[2:] for r in api_pages.flatten_wb_acceptance(pages).collect()] == [(1, 2.5, None)]
