"""Infer the flattened schema of JSON items to detect schema drift in a feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.execution import checkpoint
from tagtide.operators.batches import union_batches


def infer_fields(items: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Infer the storage type and non-null item count per group and dotted ``field_path``.

    ``items`` holds each item as a variant in ``item``. One pass counts the items of each schema and
    keeps a sample. Only the samples are then flattened, one level of nesting at a time.
    They must not pass through Parquet, which may store an integer as a decimal.
    """
    schemas = checkpoint(
        items.groupBy(*group_columns, F.schema_of_variant("item").alias("shape")).agg(
            F.count("*").alias("items"), F.any_value("item").alias("specimen")
        )
    )
    # A dotted key and a nested key can resolve to the same path; count the item only once.
    per_schema = (
        _extract_leaf_fields(schemas)
        .groupBy(*group_columns, "field_path", "shape", "items")
        .agg(F.collect_set("kind").alias("kinds"))
    )
    fields = per_schema.groupBy(*group_columns, "field_path").agg(
        F.sum("items").alias("present"),
        F.array_distinct(F.flatten(F.collect_set("kinds"))).alias("kinds"),
    )
    totals = schemas.groupBy(*group_columns).agg(F.sum("items").alias("items"))
    return fields.join(totals, list(group_columns)).select(
        *group_columns,
        "field_path",
        _resolve_common_type(F.sort_array("kinds")).alias("data_type"),
        "present",
        (F.col("items") - F.col("present")).alias("absent"),
    )


def _extract_leaf_fields(schemas: DataFrame) -> DataFrame:
    other_columns = [name for name in schemas.columns if name != "specimen"]
    members = schemas.sparkSession.tvf.variant_explode(F.col("specimen").outer())
    objects = schemas.withColumn("field_path", F.lit(None).cast("string"))
    levels = []
    while not levels or not objects.isEmpty():
        level = checkpoint(
            objects.lateralJoin(members).select(
                *other_columns,
                F.concat_ws(".", "field_path", "key").alias("field_path"),
                F.col("value").alias("specimen"),
                _normalize_variant_type(F.schema_of_variant("value")).alias("kind"),
            )
        )
        levels.append(
            level.filter(~F.col("kind").isin("object", "null")).drop("specimen")
        )
        objects = level.filter(F.col("kind") == "object")
    return union_batches(*levels)


def _normalize_variant_type(variant_type: Column) -> Column:
    """Normalize a variant type name. Only numbers with no fraction or exponent parse as BIGINT."""
    return (
        F.when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("DECIMAL"), "double")
        .when(variant_type == "VOID", "null")
        .otherwise(F.lower(variant_type))
    )


def _resolve_common_type(type_names: Column) -> Column:
    return (
        F.when(F.size(type_names) == 1, type_names[0])
        .when(type_names == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
