"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from moodtape.plans.analysis import jobs as analysis
from moodtape.plans.collection import jobs as collection
from moodtape.plans.files import jobs as files
from moodtape.plans.modelling import backtests, forecasts, study
from moodtape.plans.prices import jobs as prices
from moodtape.plans.rules import jobs as rules
from moodtape.plans.sentiment import jobs as sentiment
from moodtape.plans.sentiment import reports
from moodtape.plans.text import jobs as text
from moodtape.streaming import daily, ingest, intraday

Job = Callable[..., DataFrame]

_BATCH_MODULES = (collection, text, sentiment, reports, prices, files, analysis, rules)
_MODEL_MODULES = (backtests, study, forecasts)
_STREAM_MODULES = (ingest, daily, intraday)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions whose first two parameters are `spark` and `data_dir`."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS: dict[str, Job] = {
    name: job
    for module in (*_BATCH_MODULES, *_MODEL_MODULES, *_STREAM_MODULES)
    for name, job in _discover_jobs(module).items()
}
