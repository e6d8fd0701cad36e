"""Parse a JSON column once to extract all the fields used downstream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postings_mart.functions.basics import let
from postings_mart.functions.json_values import (
    is_object,
    preserve_number_literals,
    numbers_restored,
    parse_object,
)

FIELDS = "json_fields"


def with_column_computed_once(rows: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into each filter, which would parse every string twice.
    Spark cannot push a filter below the generator it depends on, so the column is wrapped in a single-row explode.
    """
    return rows.withColumn(name, F.explode(F.array(column)))


def with_fields(rows: DataFrame, json_column: str, *field_names: str) -> DataFrame:
    """Parse the given top-level JSON fields so they can be accessed with `field`."""
    schema = StructType(
        [StructField(name, StringType()) for name in dict.fromkeys(field_names)]
    )

    def extract_fields(parsed: Column) -> Column:
        values = (
            numbers_restored(parsed["content"][name]).alias(name)
            for name in schema.names
        )
        return F.when(is_object(parsed), F.struct(*values))

    return with_column_computed_once(
        rows,
        FIELDS,
        let(
            parse_object(preserve_number_literals(json_column), schema), extract_fields
        ),
    )


def field(name: str) -> Column:
    """Return a parsed field as text: the content of a string, or the JSON representation of any other value.

    The result is null if the field is missing or null, or if the input is not a JSON object.
    """
    return F.col(FIELDS)[name]
