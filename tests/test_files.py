import os

import pytest

from starmart.schemas import STAGING_COLUMN_NAMES, STAGING_COLUMNS
from starmart.sources import landing
from starmart.sources.files import read_extract_files, read_jdbc_table
from starmart.sources.tables import read_landing
from tests import csv_reference
from tests.conftest import sf_dir

HEADER = ",".join(n for n, _ in STAGING_COLUMNS)


def _write_files(folder, files):
    for name, body in files:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(body)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*STAGING_COLUMN_NAMES).collect())


def _without_bad_records(body):
    """The body's header and good records, each record's raw text kept as it was."""
    raw = csv_reference.raw_records(body)
    good = [r for r in raw[1:] if not csv_reference.problem([csv_reference.decode(f) for f in r])[0]]
    return "\n".join(",".join(r) for r in [raw[0], *good]) + "\n"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_files_in_storage_load_like_landed_files(spark, scratch_dir, sf):
    latest = landing.latest_deliveries(read_landing(spark, sf_dir(sf)))
    clean = [(r.file_name, r.received_at, _without_bad_records(r.body)) for r in latest.collect()]
    _write_files(scratch_dir, [(name, body) for name, _, body in clean])

    got = read_extract_files(spark, scratch_dir + "/*.csv")
    files = spark.createDataFrame(clean, "file_name string, received_at timestamp_ntz, body string")
    want = landing.load_files(files)
    assert got.columns == STAGING_COLUMN_NAMES
    assert want.count() > 0
    assert _rows(got) == _rows(want)


def test_each_row_names_its_file_and_nulls_follow_quoting(spark, scratch_dir):
    values = [str(i + 1) if t in ("int", "bigint") else (f"{i}.5" if t == "double" else f"v{i}") for i, (_, t) in enumerate(STAGING_COLUMNS)]
    unquoted_empty = list(values)
    unquoted_empty[1] = ""
    quoted_empty = list(values)
    quoted_empty[1] = '""'
    _write_files(
        scratch_dir,
        [
            ("a.csv", HEADER + "\n" + ",".join(unquoted_empty) + "\n"),
            ("b.csv", HEADER + "\r\n" + ",".join(quoted_empty) + "\r\n" + ",".join(values)),
        ],
    )
    got = sorted(
        (r.extract_file, r.customer_first_name)
        for r in read_extract_files(spark, [scratch_dir + "/a.csv", scratch_dir + "/b.csv"]).collect()
    )
    assert got == [("a.csv", None), ("b.csv", ""), ("b.csv", "v1")]


def test_a_bad_record_fails_the_read(spark, scratch_dir):
    values = ["x" if i == 0 else "1" for i in range(len(STAGING_COLUMNS))]
    _write_files(scratch_dir, [("bad.csv", HEADER + "\n" + ",".join(values) + "\n")])
    with pytest.raises(Exception):
        read_extract_files(spark, scratch_dir).collect()


def test_partitioned_jdbc_read_needs_its_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc_table(spark, "jdbc:none", "t", partition_column="id", num_partitions=4)
