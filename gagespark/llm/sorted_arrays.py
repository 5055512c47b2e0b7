"""Binary search in a sorted array column."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_less_or_equal(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= `value` in an ascending array of at most `max_size` elements. A null array gives 0."""
    steps = [2**power for power in range(max(max_size, 1).bit_length() - 1, -1, -1)]

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(lit(steps), lit(0), advance)
