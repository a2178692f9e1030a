"""Turn ML vectors into rows and arrays that SQL can aggregate and compare.

A vector column is stored as the struct (type, size, indices, values):
type 0 is sparse, with the used slots in ``indices``; type 1 is dense, with
every slot in ``values``.  Reading that form directly gives the non-empty
slots of a hashed term-count vector in time proportional to the slots used,
instead of expanding all 1,000 buckets of every row.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

def to_array(vector: Column) -> Column:
    """All slots of a vector as array<double>."""
    return vector_to_array(vector, "float64")


def stored_form(vector: Column) -> Column:
    """The vector's stored struct (type, size, indices, values)."""
    return F.unwrap_udt(vector)


def slot_indices(stored: Column) -> Column:
    """Indices of the stored values: explicit for sparse, 0..size-1 for dense."""
    dense = F.when(stored["size"] > 0, F.sequence(F.lit(0), stored["size"] - 1)) \
        .otherwise(F.array().cast("array<int>"))
    return F.when(stored["type"] == 0, stored["indices"]).otherwise(dense)


def with_stored(df, vector: str, name: str):
    """Add the stored form of a vector column once, as its own column.

    Later expressions read several fields of it; keeping it in one column
    stops the optimizer from repeating the conversion per field.
    """
    return df.withColumn(name, stored_form(F.col(vector)))


def nonzero_entries(stored: Column, index_name: str = "bucket",
                    value_name: str = "value") -> Column:
    """Array of (index, value) structs for the non-zero slots of a stored vector."""
    entries = F.arrays_zip(slot_indices(stored).alias(index_name),
                           stored["values"].alias(value_name))
    return F.filter(entries, lambda e: e[value_name] != 0.0)


def weighted_entries(counts: Column, weighted: Column, index_name: str = "bucket",
                     count_name: str = "count", weight_name: str = "weight") -> Column:
    """(index, count, weight) for the slots where the stored ``counts`` vector is non-zero.

    ``weighted`` (also in stored form) is ``counts`` scaled slot by slot, as
    IDF scaling does, so it keeps the sparse slots of ``counts`` in the same
    order.  A slot whose weight is 0 still has a count and keeps its entry.
    """
    entries = F.arrays_zip(slot_indices(counts).alias(index_name),
                           counts["values"].alias(count_name),
                           weighted["values"].alias(weight_name))
    return F.filter(entries, lambda e: e[count_name] != 0.0)


def first_index(stored: Column) -> Column:
    """Index of the first stored slot (the used slot of a one-hot vector)."""
    return F.element_at(slot_indices(stored), 1)
