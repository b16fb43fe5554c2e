"""Jobs that process downloaded daily price bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodtape.config import PRICE_END, PRICE_START
from moodtape.operators import prices
from moodtape.plans import shared
from moodtape.sources.batches import DEFAULT_BATCHES
from moodtape.sources.inputs import Inputs
from moodtape.sources.outputs import Outputs
from moodtape.stores.history import BarStore, load_in_batches


def build_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PRICE_START,
    end: date = PRICE_END,
) -> DataFrame:
    """Write each asset's price series to `prices`, from `start` (inclusive) to `end` (exclusive)."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    series = shared.load_study_prices(inputs, start, end).drop("ticker")
    stored_prices = outputs.store_by_asset("prices", series)
    assets = inputs.table("assets").select("asset", "ticker")
    missing_prices = assets.join(
        stored_prices.select("asset").distinct(), "asset", "left_anti"
    )
    outputs.warn("without_prices", missing_prices, "No prices for")
    return stored_prices


def upsert_price_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    rewrite: bool = False,
) -> DataFrame:
    """Upsert late-arriving and revised bars into the price history and flag restated closes.

    Each batch is written to its own folder. If `rewrite` is True, they are compacted at the end.
    """
    store = BarStore(spark, Outputs(spark, output_dir).path("current_bars"))
    load_in_batches(
        store, Inputs(spark, data_dir).table("price_bars"), batches, rewrite
    )
    return store.read()


def price_bar_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current bars that would drop days from a backtest or distort its returns."""
    return prices.validate_bars(
        prices.current_bars(Inputs(spark, data_dir).table("price_bars"))
    )
