import pytest

from starmart import jobs
from starmart.plans.reports_sql import REPORT_SQL
from starmart.plans.star_sql import (
    DIM_CUSTOMERS_SQL,
    DIM_PRODUCTS_SQL,
    DIM_STORES_SQL,
    DIM_SUPPLIERS_SQL,
    FACT_SALES_NULL_SAFE_SQL,
    FACT_SALES_SQL,
)
from tests.compare import assert_same
from tests.conftest import sf_dir

STAR_SQL = {
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_stores": DIM_STORES_SQL,
    "dim_suppliers": DIM_SUPPLIERS_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_sales_null_safe": FACT_SALES_NULL_SAFE_SQL,
}


@pytest.mark.parametrize("name", sorted(STAR_SQL))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_star_tables_match_sql(spark, name, sf):
    folder = sf_dir(sf)
    assert_same(getattr(jobs, name)(spark, folder), folder, STAR_SQL[name])


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reports_match_sql(spark, name, sf):
    folder = sf_dir(sf)
    assert_same(getattr(jobs, name)(spark, folder), folder, REPORT_SQL[name])
