"""Run jobs in the background and cache their results for tests.

On small inputs, runtime is dominated by single-threaded query planning, so several jobs can run concurrently.
"""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bannerlake.jobs import JOBS


class Input(NamedTuple):
    spark: SparkSession
    folder: str


@dataclass(frozen=True)
class Result:
    """The schema and rows of a collected DataFrame, with the physical plan of its final stages."""

    dtypes: list[tuple[str, str]]
    rows: list[tuple]
    plan: str

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        rows = list(zip(*(column.to_pylist() for column in df.toArrow().columns)))
        return cls(df.dtypes, rows, df._jdf.queryExecution().executedPlan().toString())


class RunCache(ThreadPoolExecutor):
    """Runs each task once and caches its result. Tasks submitted via `announce` run in the background."""

    def __init__(self, inputs: dict[str, Input]):
        super().__init__(max_workers=5)
        self._inputs = inputs
        self._started: dict[Hashable, Future] = {}

    def announce(self, key: Hashable, task: Callable[[], Any]) -> None:
        self._started[key] = self.submit(task)

    def outcome(self, key: Hashable, task: Callable[[], Any]) -> Any:
        """Return the task's result, running it synchronously if it is still queued or was never submitted."""
        if key not in self._started or self._started[key].cancel():
            future = Future()
            future.set_result(task())
            self._started[key] = future
        return self._started[key].result()

    def _collect(self, job_name: str, input_name: str) -> Result:
        return Result.of(JOBS[job_name](*self._inputs[input_name]))

    def announce_jobs(
        self, job_names: Iterable[str], input_names: Iterable[str]
    ) -> None:
        for key in product(job_names, input_names):
            self.announce(key, partial(self._collect, *key))

    def result(self, job_name: str, input_name: str) -> Result:
        """Return the job's collected result for the named input."""
        return self.outcome(
            (job_name, input_name), partial(self._collect, job_name, input_name)
        )
