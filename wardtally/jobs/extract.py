"""Ingest CSV visit extracts from external clinics.

Spark's CSV reader repairs or skips malformed records. This module parses lines against a strict grammar
instead, so every rejected line is quarantined with its rejection reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_table
from wardtally.sources.schemas import (
    ENCOUNTER_EXTRACT_SCHEMA,
    MOMENT,
    MONEY,
    VISIT_COLUMNS,
    VISIT_DDL,
)
from wardtally.sources.stored_table import VersionedTable

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on arbitrarily long notes.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = (
    rf"\A(?:(?:{_FIELD_PATTERN}),){{{len(VISIT_COLUMNS) - 1}}}(?:{_FIELD_PATTERN})\z"
)
_HEADER_PATTERN = r"(?i)\Aid,start,"

# Required formats for timestamps (2020-01-31T23:59:00Z) and amounts (-12.5). Group 1 captures the text to cast.
_TYPE_PATTERNS = {
    MOMENT: r"\A((?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)Z\z",
    MONEY: r"\A(-?\d{1,16}(?:\.\d{1,2})?)\z",
}


class ExtractStore:
    """Store of extract lines, partitioned by status. Each load writes valid and quarantined lines in one append."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"line_id bigint, file_name string, line string, {VISIT_DDL}, status string"
        )
        self._lines = VersionedTable(
            spark, path, schema, split_by="status", gather=False
        )

    def load(self, lines: DataFrame) -> None:
        """Parse and append lines whose `line_id` has not been loaded yet."""
        self._lines.append(
            parse_lines(lines.join(self._lines.read(), "line_id", "left_anti"))
        )

    def visits(self) -> DataFrame:
        """Return the valid lines as typed visit records."""
        return self._lines.read(["ok"]).select("line_id", *VISIT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text."""
        rejected = self._lines.read().filter(~F.col("status").isin("ok", "header"))
        return rejected.select("file_name", "line_id", "line", "status")

    def outcomes(self) -> DataFrame:
        """Return the status of every line, with typed fields for valid lines."""
        return self._lines.read().select("line_id", "status", *VISIT_COLUMNS)


def load_encounter_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load extract lines into a typed visit table, quarantine invalid ones, and return each line's status."""
    store = ExtractStore(spark, register_output(spark, output, "extract"))
    store.load(read_table(spark, source, ENCOUNTER_EXTRACT_SCHEMA))
    return store.outcomes()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and assign a `status`. Valid lines get typed fields; all others keep their raw text.

    The status is the first match among header, bad_shape, no_id, bad_time and bad_amount, or ok if none applies.
    """
    line = F.col("line")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    text_cols = {
        f"{name}_text": _unquote_field(F.get("fields", index))
        for index, name in enumerate(VISIT_COLUMNS)
    }
    status = (
        F.when(line.rlike(_HEADER_PATTERN), "header")
        .when(F.col("fields").isNull(), "bad_shape")
        .when(F.col("id").isNull(), "no_id")
        .when(_has_parse_error(MOMENT), "bad_time")
        .when(_has_parse_error(MONEY), "bad_amount")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return (
        lines.withColumn("fields", F.when(line.rlike(_LINE_PATTERN), fields))
        .withColumns(text_cols)
        .withColumns(
            {
                name: _cast_field(F.col(f"{name}_text"), data_type)
                for name, data_type in VISIT_COLUMNS.items()
            }
        )
        .withColumn("status", status)
        .select(
            "line_id",
            "file_name",
            F.when(~is_valid, line).alias("line"),
            *(F.when(is_valid, F.col(name)).alias(name) for name in VISIT_COLUMNS),
            "status",
        )
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    return (
        F.regexp_extract(text, _TYPE_PATTERNS[data_type], 1).try_cast(data_type)
        if data_type in _TYPE_PATTERNS
        else text
    )


def _has_parse_error(data_type: DataType) -> Column:
    column_names = [
        name
        for name, declared_type in VISIT_COLUMNS.items()
        if declared_type == data_type
    ]
    return F.greatest(
        *(
            F.col(f"{name}_text").isNotNull() & F.col(name).isNull()
            for name in column_names
        )
    )
