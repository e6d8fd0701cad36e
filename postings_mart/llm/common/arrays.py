"""Array expressions with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postings_mart.functions.basics import let


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an accumulator array would copy it once per element. A Hillis-Steele scan (1986) adds the element
    1, 2, 4, ... positions back and needs only log n passes.
    """

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
