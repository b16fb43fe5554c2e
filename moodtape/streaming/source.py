"""Source configuration and the ingestion loop for streaming jobs."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.errors import StudyError
from moodtape.schemas import INPUT_TABLES, KEY_COLUMNS
from moodtape.sources import filesystem
from moodtape.sources.batches import DEFAULT_BATCHES, split_into_fetch_spans
from moodtape.sources.file_faults import FileFault, find_batch_faults
from moodtape.sources.formats import default_fetched_at, stream_json
from moodtape.sources.inputs import Inputs, nan_to_null
from moodtape.sources.literals import create_literal_df
from moodtape.sources.outputs import Outputs
from moodtape.stores.batch_table import BatchTable
from moodtape.streaming.steps import Step, run_steps

log = logging.getLogger(__name__)

# Called with the batch ID, followed by one DataFrame of new rows per table.
BatchHandler = Callable[..., None]
# Called with a batch's file faults and the batch ID.
FaultHandler = Callable[[list[FileFault], int], None]

_FORMATS = ["json", "parquet"]
_FAULTY_FILE_SCHEMA = "file string, problem string, batch bigint"


@dataclass(frozen=True)
class StreamSource:
    """Source and execution options for a streaming job.

    With `landing_dir`, the job reads the files that collectors write to each table's subdirectory,
    at most `max_files` per batch. `landing_format` is 'parquet' or 'json' (JSON Lines). The job
    stops after processing all available files, or polls indefinitely every `trigger_seconds` if
    set. Without `landing_dir` it runs a backfill, replaying the stored tables in arrival order,
    split into `batches` parts.

    A file with a missing column, a missing key or a malformed line fails the stream with an error
    naming the file; the stream can resume once the file is replaced. With `skip_faulty_files`, the
    whole file is skipped instead and recorded in the `faulty_files` table and report. The corrected
    file must then arrive under a new name. An unreadable Parquet file always fails the stream.

    Output tables have one directory per batch. With `rewrite`, they are compacted into a single
    directory at the end of the run.
    """

    landing_dir: str | None = None
    max_files: int | None = None
    trigger_seconds: int | None = None
    batches: int = DEFAULT_BATCHES
    rewrite: bool = False
    landing_format: str = "parquet"
    skip_faulty_files: bool = False

    def __post_init__(self) -> None:
        if self.landing_format not in _FORMATS:
            raise StudyError(
                f"Files can land as {_FORMATS}, not {self.landing_format!r}."
            )

    def result(self, table: BatchTable) -> DataFrame:
        """Read an output table's current rows, compacting it first if `rewrite` is set."""
        if self.rewrite:
            table.rewrite()
        return table.read()


BACKFILL = StreamSource()


def _raise_first_fault(faults: list[FileFault], _: int) -> None:
    raise faults[0].as_error()


class _FaultyFileLog:
    """A persistent log of the files a stream has skipped across all runs."""

    def __init__(self, outputs: Outputs) -> None:
        self._outputs = outputs
        path = outputs.path("faulty_files")
        self._table = BatchTable(
            outputs.spark, path, _FAULTY_FILE_SCHEMA, lambda df: df
        )

    def set_aside(self, faults: list[FileFault], batch_id: int) -> None:
        """Record a batch's faulty files before it is processed, so an interruption loses none."""
        rows = [(fault.path, fault.problem, batch_id) for fault in faults]
        self._table.write(
            create_literal_df(self._outputs.spark, rows, _FAULTY_FILE_SCHEMA), batch_id
        )
        log.warning(
            "Left out %d faulty files. The first: %s", len(faults), faults[0].as_error()
        )

    def report(self) -> None:
        """Emit a warning report of all skipped files, if any."""
        if self._table.last_batch() >= 0:
            self._outputs.warn(
                "faulty_files", self._table.read(), "Files that were left out"
            )


def run_stream(
    source: StreamSource,
    inputs: Inputs,
    outputs: Outputs,
    tables: Sequence[str],
    handler: BatchHandler,
    *downstream_steps: Step,
) -> None:
    """Stream `tables` to `handler` and run `downstream_steps`, resuming from any checkpoints.

    Landing files are validated per batch. A backfill validates its tables once, before it starts.
    """
    if source.landing_dir:
        fault_log = _FaultyFileLog(outputs)
        on_faults = (
            fault_log.set_aside if source.skip_faulty_files else _raise_first_fault
        )
        landing_step = _build_landing_step(
            inputs.spark, source, tables, handler, on_faults
        )
        run_steps([landing_step, *downstream_steps], outputs, source.trigger_seconds)
        fault_log.report()
        return

    replay = StreamSource(landing_dir=outputs.path("replay"))
    pending = [
        _pending_backfill_batches(inputs, name, replay.landing_dir, source.batches)
        for name in tables
    ]
    for table_batches in list(zip_longest(*pending)) or [()]:
        for df, batch_dir in filter(None, table_batches):
            df.write.parquet(batch_dir, mode="overwrite")
        landing_step = _build_landing_step(inputs.spark, replay, tables, handler)
        run_steps([landing_step, *downstream_steps], outputs)


def _pending_backfill_batches(
    inputs: Inputs, name: str, landing_dir: str, n_batches: int
) -> list[tuple[DataFrame, str]]:
    """Return (DataFrame, landing directory) pairs for a table's batches not yet replayed."""
    spark = inputs.spark
    df = inputs.table(name)
    table_dir = f"{landing_dir}/{name}"
    spans = split_into_fetch_spans(df, n_batches)
    if set(filesystem.list_names(spark, table_dir)) - {span.label for span in spans}:
        raise StudyError(
            f"{name} or its cuts changed since this backfill began. Start a new one."
        )
    return [
        (span.of(df), f"{table_dir}/{span.label}")
        for span in spans
        if not filesystem.exists(spark, f"{table_dir}/{span.label}/_SUCCESS")
    ]


def _read_landing_stream(
    spark: SparkSession, source: StreamSource, name: str
) -> DataFrame:
    schema = INPUT_TABLES[name]
    table_dir = f"{source.landing_dir}/{name}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if source.max_files:
        reader = reader.option("maxFilesPerTrigger", source.max_files)
    if source.landing_format == "json":
        df = stream_json(reader, table_dir, schema)
    else:
        df = reader.parquet(table_dir).withColumn("malformed", F.lit(False))
    return nan_to_null(df.withColumn("file", F.col("_metadata.file_path")))


def _build_landing_step(
    spark: SparkSession,
    source: StreamSource,
    tables: Sequence[str],
    handler: BatchHandler,
    on_faults: FaultHandler | None = None,
) -> Step:
    """Union the tables' streams into one query, so they share a checkpoint and a single writer.

    If `on_faults` is given, files are validated and faulty ones go to it instead of `handler`.
    """
    streams = {name: _read_landing_stream(spark, source, name) for name in tables}
    tagged = [
        stream.withColumn("table", F.lit(name)) for name, stream in streams.items()
    ]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)

    def find_faults(table_dfs: list[DataFrame]) -> Iterator[FileFault]:
        for name, df in zip(tables, table_dfs):
            yield from find_batch_faults(
                df, KEY_COLUMNS[name], source.landing_format == "parquet"
            )

    def dispatch(batch_df: DataFrame, batch_id: int) -> None:
        table_dfs = [
            batch_df.filter(F.col("table") == t).select(*streams[t].columns)
            for t in tables
        ]
        if on_faults and (faults := sorted(find_faults(table_dfs))):
            on_faults(faults, batch_id)
            is_valid_file = ~F.col("file").isin([fault.uri for fault in faults])
            table_dfs = [df.filter(is_valid_file) for df in table_dfs]
        filled_columns = {"fetched_at": F.coalesce("fetched_at", default_fetched_at())}
        handler(
            batch_id,
            *[
                df.withColumns(filled_columns).drop("file", "malformed")
                for df in table_dfs
            ],
        )

    return Step("landing", unioned, dispatch)
