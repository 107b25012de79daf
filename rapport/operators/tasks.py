"""How many tasks share the rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 100_000


def tasks_for(table: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Number of tasks that keeps each at about ``rows_per_task`` rows of ``table``, however large it is.

    Spark's own number of shuffle partitions is fixed, and small ones are
    merged by their compressed size.  Ids compress so well that a task could
    then need gigabytes to sort or group its rows.  Counting the rows of a
    stored table only reads the files' footers.
    """
    return max(1, -(-table.count() // rows_per_task))
