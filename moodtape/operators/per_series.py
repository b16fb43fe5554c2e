"""Apply NumPy functions to each daily time series.

A series has one row per day, so per-task memory is bounded by the date range regardless of table
size. Larger tables contain more series, which are distributed across the cluster.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtape.cluster import register_module_by_value, spread

register_module_by_value(__name__)

SeriesFunction = Callable[[pa.Table], dict]


def to_matrix(series: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns of a series to a matrix of doubles, filling nulls with 0."""
    return np.column_stack(
        [series[name].fill_null(0).to_numpy() for name in columns]
    ).astype(float)


def _extend_schema(
    base_schema: StructType, added_ddl: str
) -> tuple[StructType, pa.Schema]:
    schema = StructType([*base_schema, *StructType.fromDDL(added_ddl)]).toNullable()
    return schema, to_arrow_schema(schema)


def extend_series(
    daily_df: DataFrame, keys: Sequence[str], func: SeriesFunction, added_ddl: str
) -> DataFrame:
    """Apply `func` to each date-sorted series and append the columns declared in `added_ddl`."""
    schema, arrow_schema = _extend_schema(daily_df.schema, added_ddl)

    def extend(series: pa.Table) -> pa.Table:
        ordered = series.sort_by("date")
        for name, values in func(ordered).items():
            ordered = ordered.append_column(
                name, pa.array(values, arrow_schema.field(name).type)
            )
        return ordered

    return spread(daily_df, keys).groupBy(*keys).applyInArrow(extend, schema)


def summarize_series(
    daily_df: DataFrame, keys: Sequence[str], func: SeriesFunction, added_ddl: str
) -> DataFrame:
    """Aggregate each date-sorted series with `func` to one row of keys and `added_ddl` columns."""
    schema, arrow_schema = _extend_schema(daily_df.select(*keys).schema, added_ddl)

    def summarize(series: pa.Table) -> pa.Table:
        row = series.select(list(keys)).slice(0, 1)
        for name, value in func(series.sort_by("date")).items():
            row = row.append_column(
                name, pa.array([value], arrow_schema.field(name).type)
            )
        return row

    return spread(daily_df, keys).groupBy(*keys).applyInArrow(summarize, schema)


def apply_models(
    daily_df: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], dict],
    added_ddl: str,
) -> DataFrame:
    """Apply `func` to each series and its single row in `models`, appending `added_ddl` columns.

    Series without a model are dropped. Cogrouping passes the model once per series, whereas a join
    would duplicate it on every daily row.
    """
    schema, arrow_schema = _extend_schema(daily_df.schema, added_ddl)

    def extend(series: pa.Table, model: pa.Table) -> pa.Table:
        if series.num_rows == 0 or model.num_rows == 0:
            return arrow_schema.empty_table()
        for name, values in func(series, model).items():
            series = series.append_column(
                name, pa.array(values, arrow_schema.field(name).type)
            )
        return series

    cogrouped = (
        spread(daily_df, keys)
        .groupBy(*keys)
        .cogroup(spread(models, keys).groupBy(*keys))
    )
    return cogrouped.applyInArrow(extend, schema)
