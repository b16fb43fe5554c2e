"""Helpers for building array expressions."""

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `use`.

    The optimizer may inline a column into a lambda that references it, re-evaluating it for every
    array element. Lambda variables are never inlined, which keeps the cost linear in text length.
    """
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a nested Python value; much cheaper than one `lit` per leaf."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def build_literal_lookup(
    mapping: dict[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a constant-time lookup function for `mapping` that returns null for missing keys.

    Spark map lookups are linear scans, so the keys are sharded into many small maps by CRC32 hash.
    """
    shards = [{} for _ in range(len(mapping) + 1)]
    for key, value in mapping.items():
        shards[zlib.crc32(key.encode()) % len(shards)][key] = value
    maps = nested_literal(shards, f"array<map<string, {value_type}>>")
    return lambda key: F.get(maps, (F.crc32(key) % len(shards)).cast("int"))[key]
