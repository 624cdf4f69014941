"""JSON field access that tells absent, null and wrongly typed values apart.

Review payloads are parsed once into Spark's VARIANT type. A field is then
looked up as a variant: SQL NULL means the key is absent, a variant null
(type ``VOID``) means it is present but null, and ``schema_of_variant`` names
its JSON type. These helpers turn that into typed columns with defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant; NULL when absent or ``v`` is not an object."""
    return F.try_variant_get(v, path, "variant")


def json_type(x: Column) -> Column:
    """JSON type name of a variant (``VOID`` for null, ``OBJECT<...>``, ``BIGINT``...)."""
    return F.schema_of_variant(x)


def is_number(x: Column) -> Column:
    """True for a JSON number (booleans are not numbers)."""
    return F.coalesce(json_type(x).rlike(_NUMERIC), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(json_type(x) == "STRING", F.lit(False))


def is_object(x: Column) -> Column:
    return F.coalesce(json_type(x).startswith("OBJECT"), F.lit(False))


def is_true(x: Column) -> Column:
    """True only for JSON ``true``."""
    return F.coalesce((json_type(x) == "BOOLEAN") & F.try_variant_get(x, "$", "boolean"),
                      F.lit(False))


def truthy(x: Column) -> Column:
    """JSON truthiness: absent, null, false, 0, "", [] and {} are false."""
    t = json_type(x)
    return (F.when(x.isNull() | (t == "VOID"), F.lit(False))
             .when(t == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
             .when(t.rlike(_NUMERIC), F.try_variant_get(x, "$", "double") != 0)
             .when(t == "STRING", F.try_variant_get(x, "$", "string") != "")
             .when(t.startswith("ARRAY"), F.size(F.try_variant_get(x, "$", "array<variant>")) > 0)
             .when(t.startswith("OBJECT"), t != "OBJECT<>")
             .otherwise(F.lit(True)))


def text_or(x: Column, default: str) -> Column:
    """A JSON string; ``default`` when absent; NULL when null or not a string."""
    return (F.when(x.isNull(), F.lit(default))
             .when(is_string(x), F.try_variant_get(x, "$", "string")))


def count_or(x: Column, default: int = 0) -> Column:
    """A JSON number as bigint; ``default`` when absent; NULL when null or not a number."""
    return (F.when(x.isNull(), F.lit(default).cast("long"))
             .when(is_number(x), F.try_variant_get(x, "$", "bigint")))


def optional_text(x: Column) -> Column:
    """A JSON string, else NULL (absent, null or another type)."""
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))
