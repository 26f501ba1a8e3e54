"""Column helpers that let operators run on DataFrames with arbitrary extra columns."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twotrack.operators.groups import with_column_evaluated_once

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with '' and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def document_key(id_column: str, text: str) -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    text_hash = F.when(F.col(text).isNotNull(), F.xxhash64(text))
    return F.struct(F.col(id_column).alias("id"), text_hash.alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once per row even if they are filtered on later."""
    temp_column = unique_column_name(df, "fields")
    struct_df = with_column_evaluated_once(df, temp_column, struct)
    fields = struct_df.schema[temp_column].dataType.fieldNames()
    return struct_df.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def apply_preserving_columns(
    df: DataFrame,
    input_columns: Collection[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``operator`` and return only the columns of ``df``. It can read and modify only ``input_columns``."""
    aliases = [
        name if name in input_columns else f"_carried_{i}"
        for i, name in enumerate(df.columns)
    ]
    return operator(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it per use, even inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
