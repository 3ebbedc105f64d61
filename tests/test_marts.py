import pytest

from starmart import jobs
from starmart.plans.marts_sql import FACT_SERIAL_IDS_SQL, MART_SQL
from tests.compare import assert_same
from tests.conftest import sf_dir


@pytest.mark.parametrize("name", sorted(MART_SQL))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_marts_match_sql(spark, name, sf):
    folder = sf_dir(sf)
    assert_same(getattr(jobs, name)(spark, folder), folder, MART_SQL[name])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fact_serial_ids_match_sql(spark, sf):
    folder = sf_dir(sf)
    assert_same(jobs.fact_serial_ids(spark, folder), folder, FACT_SERIAL_IDS_SQL)
