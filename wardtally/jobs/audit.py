"""Profile the columns that reports depend on for nulls, duplicate keys and orphaned foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.times import epoch_micros
from wardtally.sources.readers import read_table
from wardtally.sources.schemas import (
    ENCOUNTERS,
    MOMENT,
    PATIENTS,
    PAYERS,
    PROCEDURES,
    Table,
)

_AUDITED_TABLES = (ENCOUNTERS, PATIENTS, PAYERS, PROCEDURES)
_AUDITED_COLUMNS = [
    (table.name, column) for table in _AUDITED_TABLES for column in table.schema.names
]

# Maps each foreign key to the id column it references. Each id column is referenced by at most one foreign key.
_FOREIGN_KEYS = {
    ("encounters", "patient"): ("patients", "id"),
    ("encounters", "payer"): ("payers", "id"),
    ("visit_procedures", "encounter"): ("encounters", "id"),
}


def audit_table_columns(spark: SparkSession, source: str) -> DataFrame:
    """Validate the four table schemas, then count rows, nulls, distinct values and orphans per column."""
    return audit_columns(
        {table.name: read_table(spark, source, table) for table in _AUDITED_TABLES}
    )


def audit_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row of exact counts per column. Duplicate rows are included in the counts.

    Foreign key values are grouped under the id column they reference. A referenced value missing from that
    column is an orphan, so the counts need only one scan per table and one shuffle, without joining the tables.
    """
    value_counts = (
        reduce(
            DataFrame.union,
            (_unpivot_cells(tables[table.name], table) for table in _AUDITED_TABLES),
        )
        .groupBy("home", "value")
        .agg(
            F.count_if(~F.col("points")).alias("held"),
            F.count_if("points").alias("pointed"),
        )
    )
    fk_index_by_target = {
        _AUDITED_COLUMNS.index(target): _AUDITED_COLUMNS.index(column)
        for column, target in _FOREIGN_KEYS.items()
    }
    fk_index_map = F.create_map(
        *(F.lit(index) for pair in fk_index_by_target.items() for index in pair)
    )
    stacked_counts = F.stack(
        F.lit(2), "home", "held", F.try_element_at(fk_index_map, "home"), "pointed"
    )
    row_count = F.col("rows")
    is_null = F.col("value").isNull()
    column_stats = (
        value_counts.select("value", "held", stacked_counts.alias("number", "rows"))
        .filter(row_count > 0)
        .groupBy("number")
        .agg(
            F.sum(row_count).alias("num_rows"),
            F.sum(F.when(is_null, row_count)).alias("num_null"),
            F.count("value").alias("num_distinct"),
            F.sum(F.when(~is_null & (F.col("held") == 0), row_count)).alias(
                "num_orphan"
            ),
        )
    )
    column_names = F.lit([list(column) for column in _AUDITED_COLUMNS])
    all_columns = value_counts.sparkSession.range(1).select(
        F.posexplode(column_names).alias("number", "name")
    )
    return (
        all_columns.join(column_stats, "number", "left")
        .fillna(0)
        .select(
            F.col("name")[0].alias("table_name"),
            F.col("name")[1].alias("column_name"),
            "num_rows",
            "num_null",
            "num_distinct",
            F.when(
                F.col("number").isin(*fk_index_by_target.values()), F.col("num_orphan")
            ).alias("num_orphan"),
        )
    )


def _unpivot_cells(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot to one row per cell, with a column index (`home`), string `value` and foreign key flag (`points`).

    For foreign keys, `home` is the index of the referenced column.
    """
    stack_args = []
    for field in table.schema:
        column = (table.name, field.name)
        value = (
            epoch_micros(field.name) if field.dataType == MOMENT else F.col(field.name)
        )
        target_index = _AUDITED_COLUMNS.index(_FOREIGN_KEYS.get(column, column))
        stack_args += [
            F.lit(target_index),
            value.cast("string"),
            F.lit(column in _FOREIGN_KEYS),
        ]
    return df.select(
        F.stack(F.lit(len(table.schema)), *stack_args).alias("home", "value", "points")
    )
