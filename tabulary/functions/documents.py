"""JSON parsing with strict syntax validation and permissive handling of type mismatches.

Spark's parsers stop after the first JSON value and ignore trailing content. To detect this, each
input is wrapped in an envelope whose final sentinel field is only reached if the input is exactly
one complete value. Malformed input could close the envelope early, so it must parse inside both an
array and an object: a bracket that closes one is a syntax error in the other.
"""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
)

from tabulary.functions.columns import ColumnOrName, column, bind_once, quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in variants, keeping the last value. Affects the whole session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_string(variant: Column) -> Column:
    """Return true if the variant is a JSON string."""
    return F.schema_of_variant(variant) == "STRING"


def is_number(variant: Column) -> Column:
    """Return true if the variant is a JSON number."""
    return F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def parse_json_column(name: str, schema: str) -> Column:
    """Parse the named JSON string column using `schema`; return null for invalid JSON.

    A type mismatch in a numeric, array or struct field nulls only that field. String fields
    receive non-string values as JSON text. For duplicate keys, the last value is used.
    Documents that match the schema are read in one streaming parse; the rest fall back to
    variant parsing and are cast value by value.
    """
    allow_duplicate_json_keys(SparkSession.active())
    return _build_parse_expr(name, schema)


@cache
def _build_parse_expr(name: str, schema: str) -> Column:
    wrapped_json = F.concat(F.lit('{"body":['), column(name), F.lit('],"whole":true}'))

    def is_complete(envelope: Column) -> Column:
        return envelope["whole"] & (F.size(envelope["body"]) == 1)

    def cast_body(envelope: Column) -> Column:
        value = _cast_variant(F.get(envelope["body"], 0), DataType.fromDDL(schema))
        return F.when(is_complete(envelope), value)

    def extract_body(envelope: Column) -> Column:
        variant_envelope = F.try_parse_json(wrapped_json).try_cast(
            "struct<body:array<variant>,whole:boolean>"
        )
        matches_schema = envelope["fault"].isNull() & is_complete(envelope)
        return F.when(matches_schema, F.get(envelope["body"], 0)).otherwise(
            bind_once(variant_envelope, cast_body)
        )

    parsed = F.from_json(
        wrapped_json,
        f"body array<{schema}>, whole boolean, fault string",
        _STRICT_JSON_OPTIONS,
    )
    object_keys = F.json_object_keys(
        F.concat(F.lit('{"body":'), column(name), F.lit("}"))
    )
    return F.when(object_keys.isNotNull(), bind_once(parsed, extract_body))


def _cast_variant(variant: Column, target_type: DataType) -> Column:
    """Recursively cast a variant to `target_type`, nulling values with a mismatched JSON type."""
    if isinstance(target_type, StructType):

        def cast_fields(struct_col: Column) -> Column:
            fields = (
                _cast_variant(struct_col[f.name], f.dataType).alias(f.name)
                for f in target_type
            )
            return F.when(struct_col.isNotNull(), F.struct(*fields))

        return bind_once(
            variant.try_cast(struct_of_variants(target_type.names)), cast_fields
        )
    if isinstance(target_type, ArrayType):
        items = variant.try_cast("array<variant>")
        return F.transform(
            items, lambda item: _cast_variant(item, target_type.elementType)
        )
    converted = variant.try_cast(target_type.simpleString())
    if isinstance(target_type, IntegralType):
        return F.when(F.schema_of_variant(variant) == "BIGINT", converted)
    if isinstance(target_type, FractionalType):
        return F.when(is_number(variant), converted)
    return converted


def struct_of_variants(field_names: Iterable[str]) -> str:
    """Build DDL for a struct of variants, which keep their JSON types and are null only if absent."""
    return "struct<" + ",".join(f"{quoted(name)}:variant" for name in field_names) + ">"


def to_nested_struct(field_mapping: Mapping[str, ColumnOrName | Mapping]) -> Column:
    """Build a nested struct from flat columns according to `field_mapping`."""
    return F.struct(
        *(
            (
                to_nested_struct(source)
                if isinstance(source, Mapping)
                else column(source)
            ).alias(name)
            for name, source in field_mapping.items()
        )
    )
