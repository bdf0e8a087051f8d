"""Reading texts that have to be one JSON object and nothing else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_object(df: DataFrame, text: Column | str, schema: T.DataType | str, into: str) -> DataFrame:
    """``df`` with ``into``: the object that ``text`` holds, or null.

    Text after the object makes it null, as do a cut-off object and any other value.  The
    parsed text leaves a generator, so later filters don't make Spark parse it again.
    """
    text = F.col(text) if isinstance(text, str) else text
    # Read as the only element of an array, an object followed by anything else is an error.
    listed = F.concat(F.lit("["), text, F.lit("]"))
    kind = f"array<{schema if isinstance(schema, str) else schema.simpleString()}>"
    parsed = df.withColumn(into, F.explode(F.array(F.from_json(listed, kind))))
    return parsed.withColumn(into, F.when(F.size(into) == 1, F.get(into, F.lit(0))))
