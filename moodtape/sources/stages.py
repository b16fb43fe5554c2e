"""Checkpointed stages that let a long-running job resume after a restart."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from moodtape.sources import filesystem
from moodtape.sources.outputs import Outputs

log = logging.getLogger(__name__)


class StageRunner:
    """Runs each stage unless it has already completed with the same inputs.

    A stage is complete only once its commit marker, `_receipt.json`, is published after its data.
    The marker is stored in the data folder, so overwriting the data removes it. `origin` describes
    the inputs and options; when it changes, every stage is rebuilt.
    """

    def __init__(self, outputs: Outputs, origin: dict[str, str]) -> None:
        self._outputs = outputs
        self._origin = origin
        self.row_counts: dict[str, int] = {}

    def run(
        self, name: str, build: Callable[[], DataFrame], **layout: bool
    ) -> DataFrame:
        """Return a stage's stored output, building it if needed; see `Outputs.store_by_asset`."""
        spark = self._outputs.spark
        path = f"{self._outputs.path(name)}/_receipt.json"
        marker = (
            filesystem.read_json(spark, path) if filesystem.exists(spark, path) else {}
        )
        is_complete = marker.get("origin") == self._origin
        if not is_complete:
            df = self._outputs.store_by_asset(name, build(), **layout)
            schema = df.schema.jsonValue()
            marker = {"origin": self._origin, "rows": df.count(), "schema": schema}
            filesystem.publish_json(spark, path, marker)
        log.info(
            "%s: %d rows (%s)", name, marker["rows"], "kept" if is_complete else "built"
        )
        self.row_counts[name] = marker["rows"]
        return self._outputs.read(name, StructType.fromJson(marker["schema"]))
