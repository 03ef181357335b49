"""Expressions for parsing JSON API responses."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.arrays import bind_once

# Reject the non-standard JSON syntax that Spark accepts by default.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
# The key is random so a payload cannot forge it to close the envelope or open another.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def parse_response(payload: Column, item_type: str) -> Column:
    """Parse a response into ``struct<items, has_more>``, or null if it is invalid.

    A valid response is a single well-formed JSON object with an ``items`` array whose elements
    match ``item_type``. ``has_more`` is true only for the JSON literal ``true``.
    """
    # Spark's parser stops after the first value. Wrapping the payload in an envelope forces a full
    # parse, which detects trailing garbage and concatenated responses.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        payload,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    schema = (
        f"{_SENTINEL_FIELD} array<struct<items: array<{item_type}>, has_more: variant, {_SENTINEL_FIELD}: boolean>>, "
        "malformed string"
    )

    def unwrap(parsed: Column) -> Column:
        body = F.get(parsed[_SENTINEL_FIELD], 0)
        sentinel = F.get(parsed[_SENTINEL_FIELD], 1)
        is_well_formed = sentinel[_SENTINEL_FIELD] & parsed["malformed"].isNull()
        has_more = F.to_json(body["has_more"]) == "true"
        response = F.struct(body["items"].alias("items"), has_more.alias("has_more"))
        return F.when(is_well_formed & body["items"].isNotNull(), response)

    return bind_once(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap)


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
