"""Collect shuffle and broadcast row counts from executed plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


@dataclass
class Moved:
    """Row counts for each shuffle and broadcast exchange."""

    shuffled: list[int] = field(default_factory=list)
    broadcast: list[int] = field(default_factory=list)

    def run(self, df: DataFrame) -> "Moved":
        """Execute the DataFrame and record the row counts of its exchanges."""
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        self._add(execution.executedPlan())
        return self

    def _add(self, plan) -> None:
        node_name = plan.nodeName()
        if node_name == "AdaptiveSparkPlan":
            self._add(plan.executedPlan())
        elif node_name.endswith("QueryStage"):
            self._add(plan.plan())
        elif node_name == "Exchange":
            self.shuffled.append(plan.metrics().apply("shuffleRecordsWritten").value())
        elif node_name == "BroadcastExchange":
            self.broadcast.append(plan.metrics().apply("numOutputRows").value())
        children = plan.children()
        for index in range(children.size()):
            self._add(children.apply(index))


@contextmanager
def moved_by_writes() -> Iterator[Moved]:
    """Record exchange metrics for every DataFrame written to Parquet within the context."""
    metrics = Moved()
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer: DataFrameWriter, *args, **kwargs) -> None:
        metrics.run(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_with_metrics):
        yield metrics
