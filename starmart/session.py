"""Session helpers: output locations and the checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.starmart.output.dir"
#: Folders of the tables stored so far by the innermost :func:`store_result`.
_working: ContextVar[list[str] | None] = ContextVar("working", default=None)


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables unless given explicit locations.

    Taken from ``spark.starmart.output.dir`` when set, else a ``starmart`` folder in the
    session's warehouse, which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "starmart")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder; the cluster's setting is used when present."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


@contextmanager
def computed(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, computed once into a folder of their own, which goes when the block succeeds.

    If the block fails, the folder stays and the error names it, so that nothing computed is lost.
    """
    spark = rows.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/computed-{uuid4().hex}"
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    except Exception as error:
        error.add_note(f"The computed rows are in {path}")
        raise
    _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def new_table_path(spark: SparkSession, name: str) -> str:
    """A new folder in the checkpoint folder; it goes with the other tables of a :func:`store_result`."""
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid4().hex}"
    if (made := _working.get()) is not None:
        made.append(path)
    return path


def store(rows: DataFrame) -> DataFrame:
    """``rows`` as a Parquet table in the checkpoint folder.

    For loops: a checkpoint keeps what the optimizer inferred about its columns, which can grow
    with each round until planning runs out of memory. A stored table starts afresh.
    """
    path = new_table_path(rows.sparkSession, "stored")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """What ``compute`` returns, stored; the tables that it stored on the way are removed.

    If it fails, they stay. It must not keep or return them in another way.
    """
    made: list[str] = []
    outer = _working.set(made)
    try:
        rows = compute()
        spark = rows.sparkSession
    finally:
        _working.reset(outer)
    result = store(rows)
    for path in made:
        _delete(spark, path)
    return result
