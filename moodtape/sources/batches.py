"""Split a stored table into batches by fetch time, for loads and backfills."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.errors import StudyError

DEFAULT_BATCHES = 3


@dataclass(frozen=True)
class FetchSpan:
    """A half-open `fetched_at` interval [`start`, `end`), in microseconds since the Unix epoch."""

    start: int
    end: int
    table_rows: int

    @property
    def label(self) -> str:
        """An identifier that is stable across restarts until rows are added to the table."""
        return f"{self.start}_{self.end}_of_{self.table_rows}"

    def of(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows fetched within this span."""
        start, end = (
            F.timestamp_micros(F.lit(bound)) for bound in (self.start, self.end)
        )
        return df.filter((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))


def split_into_fetch_spans(df: DataFrame, n_batches: int) -> list[FetchSpan]:
    """Split the `fetched_at` range evenly into `n_batches` spans, omitting zero-length ones."""
    if n_batches < 1:
        raise StudyError("The number of batches must be at least 1.")
    fetch_micros = F.unix_micros("fetched_at")
    min_micros, max_micros, n_rows = df.agg(
        F.min(fetch_micros), F.max(fetch_micros), F.count("*")
    ).first()
    if n_rows == 0:
        min_micros = max_micros = 0
    bounds = [
        min_micros + (max_micros + 1 - min_micros) * i // n_batches
        for i in range(n_batches + 1)
    ]
    return [
        FetchSpan(start, end, n_rows)
        for start, end in zip(bounds, bounds[1:])
        if start < end
    ]
