import datetime

import pytest
from pyspark.sql import functions as F

from starmart.schemas import STAGING_COLUMN_NAMES, STAGING_COLUMNS
from starmart.sources import landing
from starmart.sources.tables import read_landing
from tests import csv_reference
from tests.conftest import sf_dir

HEADER = ",".join(n for n, _ in STAGING_COLUMNS)


def _record(overrides: dict[int, str] | None = None, count: int = 50) -> str:
    values = []
    for i, (name, t) in enumerate(STAGING_COLUMNS[:count]):
        if t in ("int", "bigint"):
            v = str(i + 1)
        elif t == "double":
            v = f"{i}.5"
        else:
            v = f"{name[:4]}{i}"
        values.append(v)
    for i, v in (overrides or {}).items():
        values[i] = v
    return ",".join(values)


def _landing(spark, files):
    t0 = datetime.datetime(2025, 1, 1)
    rows = [(name, t0 + datetime.timedelta(hours=h), body) for name, h, body in files]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, body string")


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_every_record_matches_a_plain_reader(spark, sf):
    land = read_landing(spark, sf_dir(sf))
    latest = landing.latest_deliveries(land)
    got = {
        (r.file_name, r.record_number): list(r.fields)
        for r in landing.records_of_files(latest, None).collect()
    }
    want = {}
    for r in latest.collect():
        for i, fields in enumerate(csv_reference.records(r.body), start=1):
            want[(r.file_name, i)] = fields
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_bad_records_match_a_plain_reader(spark, sf):
    land = read_landing(spark, sf_dir(sf))
    got = sorted(tuple(r) for r in landing.csv_bad_records(land).collect())
    want = []
    for r in landing.latest_deliveries(land).collect():
        for i, fields in enumerate(csv_reference.records(r.body), start=1):
            bad, column = csv_reference.problem(fields)
            if bad:
                want.append((r.file_name, i, column))
    assert got == sorted(want)
    assert landing.csv_bad_records(land).columns == ["file_name", "record_number", "column_name"]


def test_quoting_line_breaks_and_empty_fields(spark):
    # Made-up files: one clean file with awkward quoting, one file with a bad price.
    desc = '"Says ""hi"", then,\r\na new line"'
    clean = "\r\n".join(
        [HEADER, _record({38: desc, 1: '""', 2: ""}), _record({0: "-7", 20: "9223372036854775807"})]
    )
    bad = "\n".join([HEADER, _record(), _record({17: "$19.99"}), _record(count=49)]) + "\n"
    stale = "\n".join([HEADER, _record()])
    land = _landing(spark, [("a.csv", 1, clean), ("b.csv", 1, bad), ("b.csv", 0, stale)])
    rows = landing.csv_load(land).orderBy("id").collect()
    assert [r.extract_file for r in rows] == ["a.csv", "a.csv"]
    assert landing.csv_load(land).columns == STAGING_COLUMN_NAMES
    first, second = rows
    assert first.id == -7 and second.id == 1
    assert second.product_description == 'Says "hi", then,\r\na new line'
    assert second.customer_first_name == "" and second.customer_last_name is None
    assert first.sale_customer_id == 9223372036854775807
    assert second.product_price == 17.5
    bad_rows = sorted(tuple(r) for r in landing.csv_bad_records(land).collect())
    assert bad_rows == [("b.csv", 2, "product_price"), ("b.csv", 3, None)]


def test_out_of_range_and_non_integer_ids_are_bad(spark):
    # Made-up file: each record breaks one numeric rule.
    body = "\n".join(
        [HEADER, _record({20: "1e3"}), _record({20: "12.5"}), _record({20: "-"}), _record({3: "2147483648"})]
    )
    got = sorted(tuple(r) for r in landing.csv_bad_records(_landing(spark, [("c.csv", 0, body)])).collect())
    assert got == [("c.csv", 1, "sale_customer_id"), ("c.csv", 2, "sale_customer_id"),
                   ("c.csv", 3, "sale_customer_id"), ("c.csv", 4, "customer_age")]


def test_body_without_records_and_final_line_break(spark):
    land = _landing(spark, [("h.csv", 0, HEADER + "\n"), ("e.csv", 0, "")])
    assert landing.csv_load(land).count() == 0
    assert landing.csv_bad_records(land).count() == 0
    one = _landing(spark, [("o.csv", 0, HEADER + "\n" + _record() + "\n")])
    assert landing.csv_load(one).count() == 1


def test_numbers_end_with_the_field(spark):
    """Made-up values: a quoted number followed by a line break is not a number."""
    from starmart.sources.landing import DECIMAL_TEXT, INTEGER_TEXT

    rows = spark.createDataFrame([("12",), ("12\n",), ("9.5",), ("9.5\n",)], "x string")
    found = [tuple(r) for r in rows.selectExpr(f"x rlike r'{INTEGER_TEXT}'", f"x rlike r'{DECIMAL_TEXT}'").collect()]
    assert found == [(True, True), (False, False), (False, True), (False, False)]
