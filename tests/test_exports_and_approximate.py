import json
import math
from collections import defaultdict

import pytest

from starmart import jobs
from starmart.plans import exports_sql
from tests.compare import assert_same, duck_rows
from tests.conftest import sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_wide_column_layout_matches_sql(spark, sf, scratch_dir):
    folder = sf_dir(sf)
    assert_same(jobs.export_wide_column(spark, folder, scratch_dir), folder, exports_sql.EXPORT_WIDE_COLUMN_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_graph_records_match_sql(spark, sf, scratch_dir):
    folder = sf_dir(sf)
    assert_same(jobs.export_graph(spark, folder, scratch_dir), folder, exports_sql.EXPORT_GRAPH_SQL)


@pytest.mark.parametrize("sf", ["odd"])
def test_documents_round_trip_to_the_report(spark, sf, scratch_dir):
    folder = sf_dir(sf)
    report = jobs.report_customers_avg_check(spark, folder).collect()
    docs = jobs.export_documents(spark, folder, scratch_dir).collect()
    assert len(docs) == len(report)
    parsed = sorted((json.dumps(json.loads(d.document), sort_keys=True) for d in docs))
    want = []
    for r in report:
        obj = {"_id": r.customer_id}
        obj.update({k: v for k, v in r.asDict().items() if k != "customer_id" and v is not None})
        want.append(json.dumps(obj, sort_keys=True))
    assert parsed == sorted(want)
    assert all(d._id == json.loads(d.document)["_id"] for d in docs)


def test_key_value_records_read_back_to_report_values(spark):
    folder = sf_dir("odd")
    report = jobs.report_customers_avg_check(spark, folder).collect()
    kv = jobs.export_key_value(spark, folder).collect()
    got = {(r.record_key, r.field): r.value for r in kv}
    assert len(got) == len(kv)
    expected = 0
    for r in report:
        key = "report_customers_avg_check:" + ("null" if r.customer_id is None else str(r.customer_id))
        for field, v in r.asDict().items():
            if field == "customer_id" or v is None:
                continue
            expected += 1
            text = got[(key, field)]
            if isinstance(v, str):
                assert text == v
            else:
                assert "e" not in text.lower() and float(text) == float(v)
    assert expected == len(kv)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_customers_by_country_within_five_percent(spark, sf):
    from starmart.plans.reports_sql import CUSTOMERS_BY_COUNTRY_SQL

    folder = sf_dir(sf)
    _, exact = duck_rows(folder, CUSTOMERS_BY_COUNTRY_SQL)
    got = {r.country: r.approx_customers for r in jobs.approx_customers_by_country(spark, folder).collect()}
    assert set(got) == {c for c, _ in exact}
    for country, n in exact:
        assert abs(got[country] - n) <= 0.05 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_store_percentiles_within_rank_error(spark, sf):
    folder = sf_dir(sf)
    fact = jobs.fact_sales(spark, folder).select("store_id", "price").collect()
    prices = defaultdict(list)
    for r in fact:
        if r.price is not None:
            prices[r.store_id].append(r.price)
    got = jobs.approx_store_check_percentiles(spark, folder).collect()
    assert {r.store_id for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.store_id])
        n = len(values)
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.median_price), (0.9, r.p90_price)):
            target = math.ceil(q * n)
            covered = [i + 1 for i, x in enumerate(values) if x == v]
            assert covered and min(abs(p - target) for p in covered) <= slack


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_top_products_bounds(spark, sf):
    folder = sf_dir(sf)
    _, counts = duck_rows(folder, "SELECT sale_product_id, COUNT(*) FROM pet_sale_extract GROUP BY 1")
    _, total = duck_rows(folder, "SELECT COUNT(*) FROM pet_sale_extract")
    n = total[0][0]
    true = {k: c for k, c in counts if k is not None}
    got = {r.product_id: r.est_sales for r in jobs.approx_top_products(spark, folder).collect()}
    for k, c in true.items():
        if c >= 0.011 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - true[k]) <= 0.001 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_source_profile_within_five_percent(spark, sf):
    folder = sf_dir(sf)
    exact = {r.column_name: r for r in jobs.source_profile(spark, folder).collect()}
    got = jobs.approx_source_profile(spark, folder).collect()
    assert len(got) == 51 and {r.column_name for r in got} == set(exact)
    for r in got:
        e = exact[r.column_name]
        assert (r.row_count, r.null_count) == (e.row_count, e.null_count)
        assert abs(r.approx_distinct - e.distinct_count) <= 0.05 * e.distinct_count
