"""Making functions callable from SQL, and the two function kinds that need Python.

* :func:`register_instance` registers a parameterised function under a name.
* :func:`register_by_name` finds a function by qualified name and registers it.
* :func:`dollar_prefix` runs its setup once per task before any row.
* :class:`WindowOnlyAggregate` is an aggregate that can only be used over a window.
"""

from __future__ import annotations

import importlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.library import SqlFunction


def register_instance(spark: SparkSession, name: str, function: SqlFunction) -> None:
    """Make ``function`` callable from SQL as ``name`` (a temporary SQL function, evaluated in the JVM)."""
    spark.sql(function.create_statement(name))


def register_by_name(spark: SparkSession, name: str, qualified_name: str,
                     java_return_type: str | None = None) -> None:
    """Register the function found at ``qualified_name`` as ``name``.

    ``package.module.attribute`` must name a :class:`SqlFunction`; a JVM class
    name on the classpath is registered with ``registerJavaFunction`` when
    ``java_return_type`` is given.
    """
    if java_return_type is not None:
        spark.udf.registerJavaFunction(name, qualified_name, java_return_type)
        return
    module_name, _, attribute = qualified_name.rpartition(".")
    function = getattr(importlib.import_module(module_name), attribute)
    if not isinstance(function, SqlFunction):
        raise TypeError(f"{qualified_name} is not a SqlFunction")
    register_instance(spark, name, function)


class DollarPrefix:
    """Prefixes text with ``$``; refuses to run before :meth:`open` has set it up."""

    def __init__(self) -> None:
        self.prefix: str | None = None

    def open(self) -> None:
        self.prefix = "$"

    def eval(self, values: pd.Series) -> pd.Series:
        if self.prefix is None:
            raise RuntimeError("DollarPrefix.eval called before open()")
        return self.prefix + values.where(values.notna(), "null").astype(str)


@F.pandas_udf(T.StringType())
def dollar_prefix(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """``$`` + value (``$null`` for null); setup runs once per task, before the first batch."""
    function = DollarPrefix()
    function.open()
    for batch in batches:
        yield function.eval(batch)


@F.arrow_udf(T.LongType())
def _constant_one(*columns: pa.Array) -> int:
    return 1


class WindowOnlyAggregate:
    """An aggregate that is only valid over a window frame; this one ignores its input and returns 1."""

    def __call__(self, *columns) -> Column:
        raise TypeError("this aggregate requires a window: use .over(window, *columns)")

    def over(self, window: WindowSpec, *columns: str | Column) -> Column:
        if not isinstance(window, WindowSpec):
            raise TypeError("a WindowSpec is required")
        return _constant_one(*columns).over(window)


over_window_one = WindowOnlyAggregate()
