"""Report registry: the public functions in the report modules whose first parameters are `spark` and `path`."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

REPORT_MODULES = (
    "crawl.queries",
    "crawl.monitoring",
    "parsing.queries",
    "parsing.effective_queries",
    "parsing.blocks",
    "parsing.paragraphs",
    "parsing.notes",
    "parsing.unread_notes",
    "parsing.amendments",
    "history.pending",
    "history.timeline",
    "history.changes",
    "history.comparisons",
    "history.audits",
    "reporting.star",
    "reporting.dashboard",
    "analysis.texts",
    "analysis.citations",
    "analysis.identity",
    "analysis.sketches",
    "analysis.rule_model",
    "analysis.risk_model",
    "analysis.topics",
    "plans.collect",
    "plans.preview",
    "plans.load_trials",
    "plans.refresh",
    "plans.backfill",
    "plans.reflag",
    "plans.compact",
    "plans.repair",
    "plans.extract",
    "plans.due",
    "plans.daily",
    "streaming.fetches",
    "streaming.pages",
    "streaming.history",
    "streaming.chain",
)


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the report functions by name, in pipeline order from crawl to analysis."""
    modules = (import_module(f"lawledger.{name}") for name in REPORT_MODULES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "path"]
    }
