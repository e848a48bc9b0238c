"""SparkSession setup with defaults tuned for the library's jobs.

Jobs run on any session: none depends on the session time zone or on ANSI mode.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from weakref import WeakKeyDictionary

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid repeated codegen and explain overhead for the same plans in jobs with many short steps.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}

_registered_formats: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tabseries")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def ship_module_to_executors(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def register_format(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source for the session and calling thread, and return its name."""
    registered = _registered_formats.setdefault(spark, set())
    if source.name() not in registered:
        spark.dataSource.register(source)
        registered.add(source.name())
    # Spark resolves formats through the thread's active session, which is unset in a new thread.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    return source.name()
