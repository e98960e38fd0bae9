"""JSON text as typed values, checked as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def with_json_object(df: DataFrame, text: str, output: str) -> DataFrame:
    """Add ``output``: the object that column ``text`` holds as a variant, or null if the text is
    not exactly one JSON object.

    White space around the object is allowed. Of a repeated key the last value counts, for which
    this sets ``spark.sql.variant.allowDuplicateKeys`` in the session.
    """
    df.sparkSession.conf.set(REPEATED_KEYS, "true")
    # Parsers stop at the end of the first value. A marker after the text, read back as the next
    # element of one list, shows that the text is one value with nothing behind it. As the marker
    # is the text's own hash, no text can hold it.
    marker = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit("["), F.col(text), F.lit(',"'), marker, F.lit('"]'))
    parsed = df.withColumn("_list", F.try_parse_json(listed))
    first = F.variant_get("_list", "$[0]", "variant")
    alone = (
        F.schema_of_variant(first).startswith("OBJECT")
        & (F.try_variant_get("_list", "$[1]", "string") == marker)
        & F.variant_get("_list", "$[2]", "variant").isNull()
    )
    return parsed.withColumn(output, F.when(alone, first)).drop("_list")


def json_field(value: Column, path: str, json_type: str, sql_type: str) -> Column:
    """The field of a variant at ``path``; null if it is missing or of another JSON type."""
    field = F.variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(field) == F.lit(json_type), F.variant_get(value, path, sql_type))
