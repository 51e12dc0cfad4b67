"""User-defined transforms that need a resource, such as a connection or a calibration model."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class RichMap:
    """A batch transform with resource setup and teardown.

    ``set_up(task, **parameters)`` takes Spark's task context and returns a context manager that
    releases the resource on exit. ``transform(resource, batch)`` takes that resource and a pandas
    DataFrame, and returns any number of rows matching ``output_schema``.
    """

    set_up: Callable[..., AbstractContextManager]
    transform: Callable[[Any, pd.DataFrame], pd.DataFrame]
    output_schema: str
    parameters: Mapping[str, Any] = field(default_factory=dict)


def map_with_resource(df: DataFrame, rich_map: RichMap) -> DataFrame:
    """Apply a ``RichMap`` to a batch or streaming DataFrame.

    The resource is opened once per task, before the first row, and closed when the task ends or fails.
    """
    set_up = rich_map.set_up
    transform = rich_map.transform
    parameters = dict(rich_map.parameters)

    def map_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with set_up(TaskContext.get(), **parameters) as resource:
            for batch in batches:
                yield transform(resource, batch)

    return df.mapInPandas(map_partition, rich_map.output_schema)
