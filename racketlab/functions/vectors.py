"""MLlib columns with size metadata, so pipeline stages need not scan a table or stream to infer the size."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame


def to_sized_vector(values: Column, size: int, name: str) -> Column:
    """Convert an array of ``size`` numbers to a dense vector column ``name`` with size metadata."""
    return array_to_vector(values.cast("array<double>")).alias(
        name, metadata=vector_size_metadata(size)
    )


def vector_size_metadata(size: int) -> dict:
    return {"ml_attr": {"num_attrs": size}}


def get_vector_size(df: DataFrame, name: str) -> int:
    size = df.schema[name].metadata.get("ml_attr", {}).get("num_attrs")
    if size is None:
        raise ValueError(
            f"the vector column {name} does not declare its size; put a VectorSizeHint before this stage"
        )
    return size


def nominal(values: Column, n_categories: int, name: str) -> Column:
    """Convert zero-based category indices to a nominal column ``name``. Absent categories keep their index."""
    return values.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": n_categories}}
    )
