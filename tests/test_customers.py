import numpy as np
import pytest

from starmart import jobs
from starmart.plans import customers_sql
from tests.compare import assert_same
from tests.conftest import sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rfm_matches_sql(spark, sf):
    folder = sf_dir(sf)
    assert_same(jobs.customer_rfm_segments(spark, folder), folder, customers_sql.CUSTOMER_RFM_SEGMENTS_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_identity_clusters_match_sql(spark, sf):
    folder = sf_dir(sf)
    assert_same(jobs.customer_identity_clusters(spark, folder), folder, customers_sql.CUSTOMER_IDENTITY_CLUSTERS_SQL)


def test_kmeans_assigns_each_customer_to_its_nearest_centre(spark):
    folder = sf_dir("sf0.01")
    out = jobs.customer_kmeans_segments(spark, folder, k=4).collect()
    assert len({r.customer_id for r in out}) == len(out)
    x = np.array([[r.total_spent, r.orders_count, r.avg_check] for r in out], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    seg = np.array([r.segment for r in out])
    assert set(seg) == {0, 1, 2, 3}
    centres = np.array([z[seg == s].mean(axis=0) for s in range(4)])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == seg).mean() > 0.99
    inertia = sum(((z[seg == s] - centres[s]) ** 2).sum() for s in range(4))
    assert inertia < 0.5 * ((z - z.mean(axis=0)) ** 2).sum()
