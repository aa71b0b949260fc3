"""Select one row per group with an aggregate, which unlike a window allows a map-side combine."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, min_by, struct


def nulls_last_key(*keys: Column | str) -> Column:
    """Build a composite sort key that orders by each key ascending, with nulls last."""
    fields = [field for key in keys for field in (isnull(key), key)]
    return struct(*fields)


def first_by(columns: list[str], *keys: Column | str) -> Column:
    """Aggregate: return a struct of ``columns`` from the first row in key order, nulls last."""
    return min_by(struct(*columns), nulls_last_key(*keys))
