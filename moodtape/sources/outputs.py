"""Writers for a job's output tables and reports."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtape.cluster import new_scratch_folder, get_target_parallelism
from moodtape.sources import buckets
from moodtape.sources.formats import CSV_DIALECT

log = logging.getLogger(__name__)

FOLDER_PER_ASSET = "spark.moodtape.folderPerAsset"
LOGGED_ROWS = 10

# Characters that are percent-encoded in partition folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
# Placeholder for an empty partition value, which is read back as null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def restore_empty_period_names(rows: DataFrame) -> DataFrame:
    """Replace null periods with empty strings, since partitioning doesn't distinguish the two."""
    if "period" not in rows.columns:
        return rows
    return rows.withColumn("period", F.coalesce("period", F.lit("")))


class Outputs:
    """Manages a job's output folder, which defaults to a new folder in shared scratch space.

    Each table has a subfolder, which a rerun overwrites. Nothing else in the folder is modified.
    Methods that store a table return it read back from storage, to avoid recomputation downstream.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self.spark = spark
        self.root = (output_dir or new_scratch_folder(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of an output table."""
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a stored table, with its columns in `schema` order."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return restore_empty_period_names(
            buckets.read(self.spark, self.path(name), fields)
        )

    def store(
        self, name: str, rows: DataFrame, options: dict | None = None
    ) -> DataFrame:
        """Write a table as Parquet without repartitioning it."""
        rows.write.options(**(options or {})).parquet(self.path(name), mode="overwrite")
        return self.read(name, rows.schema)

    def store_by_asset(
        self, name: str, rows: DataFrame, and_period: bool = False, dealt: bool = False
    ) -> DataFrame:
        """Write a table clustered by asset, sorted by date and optionally partitioned by period.

        Daily series are bucketed by asset, so downstream joins and windows need no shuffle.
        An asset's posts may span several files, so posts are only rebalanced by asset. Set `dealt`
        to skip this if they are already distributed that way. Partitioning by millions of assets
        would create millions of small files, so that layout is meant for small studies, which opt
        in with the session setting `spark.moodtape.folderPerAsset`.
        """
        is_bucketed = "created_utc" not in rows.columns and not self._folder_per_asset()
        n_buckets = get_target_parallelism(self.spark) if is_bucketed else None
        self._write_by_asset(
            rows, self.path(name), ["period"] * and_period, n_buckets, dealt
        )
        return self.read(name, rows.schema)

    def replace_period(self, name: str, period: str, rows: DataFrame) -> None:
        """Overwrite one period partition of a table stored by asset, leaving the others intact."""
        escaped_period = _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", period
        )
        path = f"{self.path(name)}/period={escaped_period or _HIVE_DEFAULT_PARTITION}"
        layout = buckets.read_bucket_layout(self.spark, self.path(name))
        self._write_by_asset(
            rows.drop("period"), path, [], layout and layout["buckets"]
        )

    def store_csv(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Write a table as CSV with a header, passing extra `options` to Spark's writer."""
        path = self.path(name)
        rows.write.options(**CSV_DIALECT, **options).csv(
            path, header=True, mode="overwrite"
        )
        return self.spark.read.options(**CSV_DIALECT).csv(
            path, rows.schema, header=True
        )

    def report(
        self, name: str, rows: DataFrame, title: str, level: int = logging.INFO
    ) -> None:
        """Write all of `rows` to reports/NAME as CSV and log the first few."""
        report_df = self.store_csv(f"reports/{name}", rows)
        preview_rows = (
            report_df.coalesce(1).take(LOGGED_ROWS) if log.isEnabledFor(level) else []
        )
        if preview_rows:
            lines = [
                "  " + ", ".join(map(str, row)) for row in [rows.columns, *preview_rows]
            ]
            path = self.path(f"reports/{name}")
            log.log(level, "%s (in full at %s):\n%s", title, path, "\n".join(lines))

    def warn(self, name: str, rows: DataFrame, title: str) -> None:
        """Report skipped records at warning level."""
        self.report(name, rows, title, logging.WARNING)

    def _folder_per_asset(self) -> bool:
        return self.spark.conf.get(FOLDER_PER_ASSET, "false").lower() == "true"

    def _write_by_asset(
        self,
        rows: DataFrame,
        path: str,
        partition_cols: list,
        n_buckets: int | None,
        dealt: bool = False,
    ) -> None:
        if n_buckets:
            buckets.write(rows, path, n_buckets, partition_cols)
            return
        sort_cols = [
            name for name in (*partition_cols, "asset", "date") if name in rows.columns
        ]
        sorted_df = (
            rows if dealt else rows.hint("rebalance", "asset")
        ).sortWithinPartitions(sort_cols)
        sorted_df.write.parquet(
            path, "overwrite", partition_cols + ["asset"] * self._folder_per_asset()
        )
