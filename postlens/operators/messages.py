"""Parse raw JSON lines from the feed and discover their schema."""

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    first,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    pandas_udf,
    schema_of_variant,
    size,
    struct,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from postlens.functions.planning import evaluate_once
from postlens.schemas import POST_FIELDS, message_type

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_message(lines: DataFrame, fields: tuple[str, ...] = POST_FIELDS) -> DataFrame:
    """Add a ``message`` struct of ``fields``, or null if ``line`` is not exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To reject such lines,
    each line is parsed as the first element of a two-element array. The second element is a
    sentinel containing the line's hash, so a line cannot forge it and close the array early.
    """
    line_hash = xxhash64("line").cast("string")
    wrapped = concat(lit("["), "line", lit(',{"_seal":"'), line_hash, lit('"}]'))
    element_schema = StructType.fromDDL(message_type(fields)).add("_seal", "string")
    parsed = from_json(wrapped, ArrayType(element_schema), _STRICT_JSON)
    is_valid = (size("_pair") == 2) & (get("_pair", 1)["_seal"] == line_hash)
    message = when(is_valid, get("_pair", 0).dropFields("_seal"))
    return (
        lines.withColumn("_pair", evaluate_once(parsed))
        .withColumn("message", message)
        .drop("_pair")
    )


def parse_messages(
    lines: DataFrame, fields: tuple[str, ...] = POST_FIELDS
) -> DataFrame:
    """Keep lines that are exactly one JSON object and add ``fields`` as top-level columns."""
    valid_df = with_message(lines, fields).where(col("message").isNotNull())
    return valid_df.select("*", "message.*").drop("message")


def select_message_summary(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, followed by the flattened fields used to filter messages."""
    return messages.select(
        *passthrough_cols,
        "id",
        "created_at",
        "text",
        "lang",
        "user.followers_count",
        "user.friends_count",
        "user.verified",
        "extended_tweet.full_text",
        isnotnull("retweeted_status").alias("is_repost"),
    )


def discover_fields(lines: DataFrame) -> DataFrame:
    """List each dotted field path and JSON type, with the number of lines and hours containing it.

    Arrays are not traversed and null fields are treated as missing. Lines with the same schema have
    the same fields, so they are grouped by schema and only one example of each is parsed in Python.
    """

    @pandas_udf("array<struct<path: string, kind: string>>")
    def extract_fields_udf(examples: pd.Series) -> pd.Series:
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            float: "number",
        }

        def extract_fields(example: str) -> list[dict]:
            fields = set()
            stack = [("", json.loads(example, parse_int=float))]
            while stack:
                prefix, obj = stack.pop()
                for name, value in obj.items():
                    if value is not None:
                        fields.add((prefix + name, json_types[type(value)]))
                    if isinstance(value, dict):
                        stack.append((f"{prefix}{name}.", value))
            return [{"path": path, "kind": json_type} for path, json_type in fields]

        return examples.map(extract_fields)

    schema_key = coalesce(schema_of_variant(try_parse_json("line")), "line")
    hourly_count = struct("day", "hour", "n_lines")
    schemas = (
        parse_messages(lines, ("id",))
        .groupBy(schema_key.alias("shape"), "day", "hour")
        .agg(count("*").alias("n_lines"), first("line").alias("example"))
        .groupBy("shape")
        .agg(
            first("example").alias("example"), collect_list(hourly_count).alias("hours")
        )
    )
    return (
        schemas.select("hours", inline(extract_fields_udf("example")))
        .select("path", "kind", inline("hours"))
        .groupBy("path", "kind")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count_distinct("day", "hour").alias("n_hours"),
        )
    )
