"""Column expressions built from native Spark functions, without Python UDFs."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression to its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]
