"""Registry of the queries and jobs that can be run on a dataset directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillwise.jobs import (
    cards,
    corrections,
    deliveries,
    exports,
    history,
    kitchen,
    loading,
    maintenance,
    menu_changes,
    reports,
    retention,
)
from tillwise.models import queries as models
from tillwise.plans.adhoc import (
    matches,
    measures,
    rankings,
    selections,
    summaries,
    texts,
)
from tillwise.plans.delivery import queries as delivery
from tillwise.plans.quality import queries as quality
from tillwise.plans.restaurant import queries as restaurant
from tillwise.streaming import catch_up

EntryPoint = Callable[..., DataFrame]

SECTIONS = {
    "Restaurant": (restaurant,),
    "Delivery": (delivery,),
    "Data quality": (quality,),
    "Loading and exporting": (loading, exports),
    "Reports and derived tables": (reports, kitchen, deliveries),
    "Changing stored tables": (
        corrections,
        history,
        cards,
        retention,
        maintenance,
        menu_changes,
    ),
    "Streaming": (catch_up,),
    "Models": (models,),
    "Everyday questions": (selections, matches, summaries, rankings, texts, measures),
}


def discover_entry_points(*modules: ModuleType) -> dict[str, EntryPoint]:
    """Return public functions defined in `modules` whose first parameters are `spark, data_dir`."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_entry_points() -> dict[str, EntryPoint]:
    """Return all entry points in the library, keyed by name."""
    return discover_entry_points(
        *(module for modules in SECTIONS.values() for module in modules)
    )


def writes_tables(entry_point: EntryPoint) -> bool:
    """Return whether the entry point is a job that writes its own results to an `output_dir`."""
    return "output_dir" in inspect.signature(entry_point).parameters
