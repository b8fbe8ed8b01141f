"""Row counts collected during a write, which avoids reading the output back."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count


def write_counted[T](write: Callable[[DataFrame], T], rows: DataFrame) -> tuple[T, int]:
    """Call ``write`` on the rows and return its result along with the row count.

    The first action in ``write`` must write all rows without a shuffle. The count then comes from
    the write tasks, whose metrics Spark applies only once even if a task is rerun.
    """
    observation = Observation()
    result = write(rows.observe(observation, count("*").alias("rows")))
    return result, observation.get["rows"]
