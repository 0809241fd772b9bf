"""Parse the vendor's JSON quote summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    to_json,
    when,
    xxhash64,
)

from fairband.functions.valuation import resolve_currency
from fairband.operators.versions import deduplicate_latest
from fairband.runtime import ensure_min_parallelism

# Maps output column names to JSON payload keys.
MEASURE_KEYS = {
    "trailing_eps": "trailingEps",
    "forward_eps": "forwardEps",
    "trailing_pe": "trailingPE",
    "forward_pe": "forwardPE",
    "trailing_peg_ratio": "trailingPegRatio",
}
CURRENCY_KEYS = ("financialCurrency", "currency")

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_quotes(payloads_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse batch or streaming payloads into typed columns, keeping ``passthrough_columns``.

    ``problem`` holds the parse error, or null if the payload is a JSON object. Measures accept only
    finite JSON numbers, so a string such as ``"Infinity"`` nulls that field and no other.
    """
    keys = [*MEASURE_KEYS.values(), *CURRENCY_KEYS, "seal"]
    fields_ddl = ", ".join(f"{key}: variant" for key in keys)
    # ``from_json`` ignores trailing content after the first value. To detect it, wrap the payload
    # in an array and append a sentinel, hashed from the payload so that it cannot be forged. The
    # sentinel is the second element only if the payload is exactly one complete JSON value.
    sentinel = xxhash64("payload").cast("string")
    envelope = concat(lit("["), "payload", lit(', {"seal": "'), sentinel, lit('"}]'))
    parsed_items = from_json(
        envelope, f"array<struct<{fields_ddl}>>", STRICT_JSON_OPTIONS
    )

    quote = get("items", 0)
    has_sentinel = _text(get("items", 1)["seal"]) == sentinel
    is_object = has_sentinel & quote.isNotNull()
    parse_error = (
        when(col("payload").isNull(), "missing_payload")
        .when(is_object, lit(None))
        .otherwise("not_a_json_object")
    )
    # Use explode so the JSON is parsed once; with a projection, pushed-down filters would reparse it.
    parsed_df = ensure_min_parallelism(payloads_df).select(
        "*", explode(array(parsed_items)).alias("items")
    )
    return parsed_df.select(
        "ticker",
        col("quote_date").alias("date"),
        *[
            _parse_json_number(quote[key]).alias(name)
            for name, key in MEASURE_KEYS.items()
        ],
        resolve_currency(*[_text(quote[key]) for key in CURRENCY_KEYS]).alias(
            "currency"
        ),
        "ingest_seq",
        parse_error.alias("problem"),
        *passthrough_columns,
    )


def _parse_json_number(value: Column) -> Column:
    """Cast a variant to double via JSON; strings and infinity are quoted, so they become null."""
    return to_json(value).try_cast("double")


def _text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def filter_valid_quotes(parsed_df: DataFrame) -> DataFrame:
    """Keep the parsed payloads that are valid JSON objects."""
    return parsed_df.filter(col("problem").isNull()).drop("problem")


def get_latest_quotes(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid quote per ticker and date."""
    return deduplicate_latest(filter_valid_quotes(parsed_df), ["ticker", "date"])


def extract_quote_info(payloads_df: DataFrame) -> DataFrame:
    """Return one row of typed measures and the reporting currency per ticker and quote date."""
    return get_latest_quotes(parse_quotes(payloads_df)).drop("ingest_seq")
