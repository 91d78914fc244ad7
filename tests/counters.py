"""Count the rows that a job reads."""

from collections.abc import Callable

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row_counter(
    read_fn: Callable[..., DataFrame], counter: Accumulator
) -> Callable[..., DataFrame]:
    """Wrap `read_fn` to increment `counter` each time one of its rows is computed, including recomputations."""

    def increment_counter() -> bool:
        counter.add(1)
        return True

    count_udf = F.udf(increment_counter, "boolean").asNondeterministic()
    return lambda *args, **kwargs: read_fn(*args, **kwargs).filter(count_udf())
