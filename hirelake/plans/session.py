"""Session settings the jobs rely on."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession


INPUT_PARTITIONS = "spark.hirelake.inputPartitions"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage (iterative graph and clustering jobs) or keep
    streaming state write below it.  It must be storage every executor can
    reach; the session owner sets it, and this raises when it is missing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if current is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return configured or current


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan into as many partitions as the session setting
    ``spark.hirelake.inputPartitions`` says.  It helps where CPU-heavy text work
    reads a table stored in few row groups, which Spark can't split.  Without the
    setting the scan's own splits stay, and nothing is shuffled."""
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def ship_code_to_workers() -> None:
    """Serialise this package's functions by value into Python tasks, so that
    executors run them even where the package is not installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["hirelake"])


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def bound_listing_parallelism(spark: SparkSession) -> None:
    """Landing folders hold many small files, and a file stream re-lists each
    new file when it plans a micro-batch.  Spark lists more than a few dozen
    paths with a distributed job of up to 10,000 tasks, one per path, which
    costs more than reading the files.  Unless the session already chooses a
    value, list with one task per core instead."""
    if spark.conf.get(LISTING_PARALLELISM, None) is None:
        spark.conf.set(LISTING_PARALLELISM, str(max(spark.sparkContext.defaultParallelism, 1)))


OPEN_COST = "spark.sql.files.openCostInBytes"
#: What opening a posting file costs, as bytes read and extracted in the same time.
SMALL_FILE_COST = 1 << 10


def read_small_files_together(spark: SparkSession) -> None:
    """Spark counts opening a file like reading 4 MiB, so a task reads 32 files at
    most, and a folder of a million postings takes tens of thousands of tasks, each
    of which reports to the driver.  Spark also deals files out from the longest to
    the shortest, so a cost far above their length puts all long texts, which take
    most of the time, into one task.  Unless the session already chooses a value,
    count a file as little more than its text."""
    if spark.conf.get(OPEN_COST, None) is None:
        spark.conf.set(OPEN_COST, str(SMALL_FILE_COST))
