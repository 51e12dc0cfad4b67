"""Shared helpers and conventions for document operators.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they handle
edge cases as follows:

- Each input row yields one output row, so duplicates are preserved and empty input stays empty.
- Other columns pass through, including nulls. Any named like an output column are overwritten.
- Null text is treated as empty. Texts are never truncated, regardless of length.
- Where earlier documents take precedence, they are ordered by ``doc_id`` ascending, nulls last.
  Rows with the same id have no precedence over each other.

An operator may scan its input more than once, so materialize the input first if it is expensive to
compute or could change between scans.
"""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

DOC_KEY = ("doc", "version")

_MAX_ID = 2**63 - 1


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Check whether a document is in the holdout fold. Documents with a null id always are."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def id_sort_key(column: str = "doc_id") -> Column:
    """Return a non-null numeric sort key for an id column, ordering nulls last."""
    return coalesce(col(column).cast("long"), lit(_MAX_ID))


def doc_key_columns() -> list[Column]:
    """Return the document key: its id and a content hash to distinguish texts sharing that id."""
    return [id_sort_key().alias("doc"), xxhash64(utf8_bytes()).alias("version")]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the document key columns and ``text`` as bytes."""
    return docs.select(*doc_key_columns(), utf8_bytes().alias("text"))


def rowwise_arrow_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (function(*(value.as_py() for value in row)) for row in zip(*columns))
        return pa.array(results, arrow_type, size=len(columns[0]))

    return arrow_udf(apply, spark_type)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream filters."""
    field_names = docs.select(struct_col).schema[0].dataType.names
    return docs.drop(*field_names).select("*", inline(array(struct_col)))


def join_doc_results(
    docs: DataFrame, results: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` on the document key and add the fields returned by ``build_struct``.

    ``build_struct`` receives the matching result row as a struct, or null if there is no match.
    ``results`` must have at most one row per document key.
    """
    join_key, result_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "found"))
    keyed = results.select(
        struct(*DOC_KEY).alias(join_key), struct("*").alias(result_col)
    )
    joined = docs.withColumn(join_key, struct(*doc_key_columns())).join(
        keyed, join_key, "left"
    )
    return with_struct_fields(joined, build_struct(col(result_col))).drop(
        join_key, result_col
    )
