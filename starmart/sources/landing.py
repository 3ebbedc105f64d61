"""Landed CSV files: parsing file bodies into typed staging rows, judging records, loading files.

A landed file is one row ``(file_name, received_at, body)``. Only the latest delivery of each file
name counts. Its body is a header line and then records whose fields bind by position to the 50
staging columns. Quoted fields may hold commas, doubled quotes and line breaks; an empty unquoted
field is NULL and a quoted empty field is ``''``; records end with LF or CR LF.

Everything here is built from Spark SQL functions, so parsing runs inside the executors' JVMs
with no Python in the data path. A file's body is split into records and each record into
fields by regular expressions whose quantifiers are possessive, so matching is linear in the
text and never backtracks. A file is judged inside its own row (one file never spans rows), so
rejecting a file with a bad record needs no shuffle; only clean files are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schemas import STAGING_COLUMNS

FIELD_COUNT = len(STAGING_COLUMNS)

# A quoted chunk: opening quote, runs of non-quotes or doubled quotes, closing quote (or end).
_QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
# One record of a body and its terminator: quoted chunks, other text without line breaks, or a
# carriage return that does not start CR LF.
RECORD_PATTERN = r"((?:" + _QUOTED + r'|[^"\r\n]++|\r(?!\n))*+)(\r?\n|\z)'
# One field of a record and its delimiter.
FIELD_PATTERN = r"((?:" + _QUOTED + r'|[^,"]++)*+)(,|\z)'

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def latest_deliveries(landing: DataFrame) -> DataFrame:
    """The latest delivery of each file name: ``file_name, received_at, body``.

    Only the narrow ``(file_name, received_at)`` pairs are aggregated; the bodies are then kept
    by a semi-join against that one-row-per-file table, which adaptive execution broadcasts when
    it is small, so bodies are not shuffled to pick the latest one.
    """
    latest = landing.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return landing.join(latest, ["file_name", "received_at"], "left_semi").select("file_name", "received_at", "body")


def _strip_suffix(t: Column, suffix_pattern: str) -> Column:
    return F.regexp_replace(t, suffix_pattern, "")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it several times.

    Expressions inside higher-order functions are not shared, so a value that a lambda reads
    per element is bound to a lambda variable of its own first.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def split_records(body: Column) -> Column:
    """Array of a body's records (header included), terminators removed.

    Matching always ends with one empty match at the end of the text, which is dropped: it is
    either the empty line after a final line break or nothing at all.
    """
    def records(tokens: Column) -> Column:
        return _let(F.size(tokens), lambda n: F.transform(
            F.filter(tokens, lambda t, i: i < n - 1), lambda t: _strip_suffix(t, r"\r?\n\z")
        ))

    return _let(F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0), records)


def decode_field(token: Column) -> Column:
    """Field text to its value: NULL when empty, quotes removed and doubled quotes undone."""
    quoted = F.regexp_extract(token, r'(?s)^"(.*)"$', 1)
    return (
        F.when(token == "", F.lit(None).cast("string"))
        .when(token.rlike(r'(?s)^".*"$'), F.replace(quoted, F.lit('""'), F.lit('"')))
        .otherwise(token)
    )


def split_fields(record: Column) -> Column:
    """Array of a record's decoded field values.

    Every field but the last is followed by a comma, so a record with n delimiters has n + 1
    fields: the first n + 1 matches, each without its delimiter.
    """
    def fields(tokens: Column) -> Column:
        def cut(delimited: Column) -> Column:
            return F.transform(
                F.slice(tokens, 1, delimited + 1),
                lambda t, i: decode_field(F.when(i < delimited, _strip_suffix(t, r",\z")).otherwise(t)),
            )

        return _let(F.size(F.filter(tokens, lambda t: t.endswith(","))), cut)

    return _let(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 0), fields)


def _converts(value: Column, type_name: str) -> Column:
    if type_name in ("int", "bigint"):
        return value.rlike(INTEGER_TEXT) & value.try_cast(type_name).isNotNull()
    if type_name == "double":
        return value.rlike(DECIMAL_TEXT)
    return F.lit(True)


def first_bad_column(fields: Column) -> Column:
    """Name of the first column, in staging order, whose text does not convert; NULL if none."""
    checks = [
        F.when(F.get(fields, i).isNotNull() & ~_converts(F.get(fields, i), t), F.lit(name))
        for i, (name, t) in enumerate(STAGING_COLUMNS)
        if t != "string"
    ]
    return F.coalesce(*checks)


def record_is_bad(fields: Column) -> Column:
    return (F.size(fields) != FIELD_COUNT) | first_bad_column(fields).isNotNull()


def file_records(body: Column) -> Column:
    """A body's records after the header, each as an array of decoded field values."""
    return F.transform(F.filter(split_records(body), lambda _, i: i > 0), split_fields)


def records_of_files(files: DataFrame, clean: bool | None = None) -> DataFrame:
    """``file_name, received_at, record_number, fields``: one row per record of ``files``.

    With ``clean=True`` only files without a bad record are kept, with ``clean=False`` only
    files with one, and with ``None`` every file.

    The verdict is computed on the file's own array of records, inside the one expression that
    is exploded, so each body is parsed once. ``posexplode_outer`` keeps the optimizer from
    adding a filter that would parse the body a second time; files that are not wanted give a
    single NULL row, removed after the explode.
    """
    def chosen(records: Column) -> Column:
        if clean is None:
            return records
        has_bad = F.exists(records, record_is_bad)
        return F.when(~has_bad if clean else has_bad, records)

    exploded = files.select(
        "file_name",
        "received_at",
        F.posexplode_outer(_let(file_records(F.col("body")), chosen)).alias("_pos", "fields"),
    )
    return exploded.where(F.col("_pos").isNotNull()).select(
        "file_name", "received_at", (F.col("_pos") + F.lit(1)).cast("bigint").alias("record_number"), "fields"
    )


def typed_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind ``fields`` by position to the staging columns; ``extract_file`` is the file name.

    Columns named in ``keep`` are carried after the staging columns.
    """
    cols = [F.get("fields", i).cast(t).alias(name) for i, (name, t) in enumerate(STAGING_COLUMNS)]
    return records.select(*cols, F.col("file_name").alias("extract_file"), *keep)


def load_files(files: DataFrame) -> DataFrame:
    """Staging rows of every clean file among ``files`` (one delivery per file name)."""
    return typed_rows(records_of_files(files, clean=True))


def csv_load(landing: DataFrame) -> DataFrame:
    """Typed staging rows of the latest delivery of each landed file that has no bad record."""
    return load_files(latest_deliveries(landing))


def bad_records(files: DataFrame) -> DataFrame:
    """Every bad record of ``files``: ``file_name, received_at, record_number, column_name``.

    ``column_name`` is NULL when the record does not have exactly 50 fields, else the first
    column whose text does not convert.
    """
    judged = records_of_files(files, clean=False).select(
        "file_name",
        "received_at",
        "record_number",
        F.when(F.size("fields") == FIELD_COUNT, first_bad_column(F.col("fields"))).alias("column_name"),
        record_is_bad(F.col("fields")).alias("_bad"),
    )
    return judged.where("_bad").drop("_bad")


def csv_bad_records(landing: DataFrame) -> DataFrame:
    """Bad records of the latest delivery of each landed file: ``file_name, record_number, column_name``."""
    return bad_records(latest_deliveries(landing)).drop("received_at")


def rejected_files(files: DataFrame) -> DataFrame:
    """``file_name, received_at, bad_records``: the files among ``files`` that hold a bad record."""
    return (
        bad_records(files)
        .groupBy("file_name", "received_at")
        .agg(F.count(F.lit(1)).alias("bad_records"))
    )
