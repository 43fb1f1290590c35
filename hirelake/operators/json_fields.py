"""Which fields landed JSON records carry, whatever a schema expects.

Each task parses its files and reports, per file, how many records hold each
field with each type.  Spark adds these reports up, so what is shuffled follows
the number of distinct fields and not that of records.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.plans.session import ship_code_to_workers
from hirelake.schemas import RECORD_COLUMNS

TYPES = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _no_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def json_records(body: str) -> Iterator[dict]:
    """The objects of a file, alone or directly in an array: of the whole text if
    it is one JSON value, else of each line that is one."""
    # Only the kind of a number matters, not its value.
    decoder = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_json)

    def values(text: str) -> list:
        try:
            value = decoder.decode(text)
        except (ValueError, RecursionError):
            return []
        return value if isinstance(value, list) else [value]

    found = values(body) or [value for line in body.split("\n") for value in values(line)]
    return (value for value in found if isinstance(value, dict))


def record_fields(record: dict) -> set[tuple[str, str]]:
    """Every field of a record with its type; ``a.b`` lies in an object, ``a[]`` in an array."""
    found = set()
    open_values = [(key, value) for key, value in record.items()]
    while open_values:
        field, value = open_values.pop()
        found.add((field, TYPES[type(value)]))
        if isinstance(value, dict):
            open_values += [(f"{field}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{field}[]", inner) for inner in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for body, landed in zip(batch.column("body"), batch.column("modification_time"), strict=True):
            counts = Counter(f for record in json_records(body.as_py() or "") for f in record_fields(record))
            # A lone surrogate, which JSON can escape, has no UTF-8 form.
            names = [field.encode("utf-8", "replace").decode() for field, _ in counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([kind for _, kind in counts], pa.string()),
                 pa.array(counts.values(), pa.int64()), pa.array([landed.as_py()] * len(counts), batch.schema.field("modification_time").type)],
                ["field", "type", "records", "landed"])


def discover_fields(files: DataFrame) -> DataFrame:
    """One row per field and type found in JSON ``files`` (``body``,
    ``modification_time``): how many ``records`` and ``files`` hold it, when the
    first and the last of them landed, and whether the record schema knows the
    field.  Text that is not JSON is passed over."""
    ship_code_to_workers()
    found = files.select("body", "modification_time").mapInArrow(
        _count_fields, "field string, type string, records bigint, landed timestamp")
    return found.groupBy("field", "type").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("files"), F.min("landed").alias("first_landed"),
        F.max("landed").alias("last_landed")).withColumn("known", F.col("field").isin(RECORD_COLUMNS))
