"""Small DataFrames built from Python literals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from moodtape.functions.arrays import nested_literal


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed `rows` as a plan literal. Unlike `createDataFrame`, this starts no Python worker."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row)) for row in rows]
    inlined_records = F.inline(
        nested_literal(records, ArrayType(fields).simpleString())
    )
    return (
        spark.range(1, numPartitions=1)
        .select(inlined_records)
        .filter(F.lit(bool(records)))
    )
