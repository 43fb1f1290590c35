"""Pieces that several text operators share."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.plans.session import checkpoint_root, ship_code_to_workers

#: Text bytes handled at once inside a task.
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``column`` (at least
    one row each), so a task's memory follows its longest text, not its row count."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """Values of a text column, a missing one as the empty text."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def map_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` that also works where executors don't have this package."""
    ship_code_to_workers()
    return df.mapInArrow(run, schema)


def remembered(function: Callable, limit: int = 10_000) -> Callable:
    """``function`` with a memory of its last results.  Unlike those of
    ``functools.lru_cache``, it can be sent to executors by value."""
    known: dict = {}

    def call(*args: object) -> object:
        if args not in known:
            if len(known) >= limit:
                known.clear()
            known[args] = function(*args)
        return known[args]

    return call


def kept_by_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once per Python worker and kept for its later tasks.

    It is kept as an attribute of a module that only exists for this purpose,
    because functions that are sent to tasks by value bring new globals each time.
    A worker keeps one object, the last that was asked for."""
    kept = sys.modules.setdefault("kept_by_worker", types.ModuleType("kept_by_worker"))
    if getattr(kept, "name", None) != name:
        kept.__dict__.update(name=name, value=make())
    return kept.value


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it from there.

    Its shuffle files are not needed any more then, so Spark is asked to remove
    them at once; the session's own setting is put back."""
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    checkpoint_root(spark)
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(setting, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's shared checkpoint folder and
    read it from there: smaller on disk than a checkpoint, where rows hold arrays."""
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row, from the CRC-32 of its key written as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                   max_chars: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A bounded sample of labelled texts: columns ``text`` and ``label``.

    Takes up to ``per_class`` keys of each label value 0 and 1, in the order of
    a hash of the key, so the choice does not depend on how rows are stored.
    The chosen keys (at most twice ``per_class``) are broadcast, which spares
    the documents a shuffle.  Texts over ``max_chars`` code points are left out
    of the sample, which bounds what a model is fitted on; scoring has no such
    limit.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).alias("label")).where(F.col("_key").isNotNull())
    picked = [known.where(F.col("label") == value).orderBy(F.xxhash64("_key"), "_key").limit(per_class)
              for value in (0, 1)]
    keys = picked[0].unionByName(picked[1]).dropDuplicates(["_key"])
    rows = documents.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return (rows.where(F.length("text") <= max_chars).join(F.broadcast(keys), "_key")
            .select("text", F.col("label").cast("int").alias("label")))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-5, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression (the last one is the intercept), by
    Newton's method with a small ridge penalty."""
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(a.shape[1])
    if not len(x):
        return w
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = a.T @ (y - p) / len(y) - ridge * w
        curve = (a * (p * (1 - p))[:, None]).T @ a / len(y) + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
