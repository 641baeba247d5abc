"""Unpack the statistics service's answers, which are JSON arrays of the form ``[metadata, records]``.

Lists that mix types have no schema, so they are read level by level, each as a list of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    posexplode,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterlake.functions.text import parse_decimal, parse_year
from meterlake.operators.frames import with_columns_no_pushdown, repartition_small_input
from meterlake.sources.schemas import GDP_RECORD

# Of several records for one figure, the greatest in this order is the newest.
RECORD_ORDER = ("fetched_at", "response_id", "record_no")

_JSON_PARSER_OPTIONS = {
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    **dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1)),
}
# Read as text, a string loses its quotes, and one that opens with a bracket would pass for a list or an object. So
# such strings get a mark in front, which is a code point that Unicode reserves for internal use.
_QUOTED_BRACKET_PATTERN = r'(?<!\\)"(?=[\[{]|\\u00[57][bB])'
_SENTINEL_CHAR = "\uffff"


def parse_gdp_records(responses: DataFrame) -> DataFrame:
    """One typed row per record object. Unreadable bodies give no rows; unreadable fields are null."""
    texts = (
        _with_parsed_body(responses)
        .select(
            "response_id",
            "fetched_at",
            posexplode(_parse_record_array()).alias("record_no", "text"),
        )
        .filter(col("text").startswith("{"))
    )
    country = _parse_json(col("record.country"), "{", "value string")
    return with_columns_no_pushdown(
        texts, record=_parse_json(col("text"), "{", GDP_RECORD)
    ).select(
        "response_id",
        "fetched_at",
        ltrim("record.countryiso3code", lit(_SENTINEL_CHAR)).alias("country_code"),
        parse_year(col("record.date")).alias("year"),
        parse_decimal(col("record.value")).alias("gdp_usd"),
        ltrim(country["value"], lit(_SENTINEL_CHAR)).alias("country_name"),
        "record_no",
    )


def parse_gdp_pages(responses: DataFrame) -> DataFrame:
    """Per response, its paging metadata and the length of its record list; null where the body has none."""
    metadata = get("answer", 0)
    paging = (
        _parse_json(metadata, "{", f"{name} bigint")[name].alias(name)
        for name in ("page", "pages", "total")
    )
    return _with_parsed_body(responses).select(
        "response_id",
        "request_id",
        *paging,
        array_size(_parse_record_array()).alias("records"),
    )


def _with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add the elements of the body as ``answer``; null unless the whole body is one JSON list."""
    # The parser stops after the first value and ignores what follows. Inside a list it has to read on, and
    # finds the end marker in second place only if nothing does follow. No body can forge its own hash.
    marker = xxhash64("body").cast("string")
    marked = regexp_replace("body", _QUOTED_BRACKET_PATTERN, f'"{_SENTINEL_CHAR}')
    listed = concat(lit("["), marked, lit(",["), marker, lit("]]"))
    wrapped = from_json(listed, "array<array<string>>", _JSON_PARSER_OPTIONS)
    parsed = with_columns_no_pushdown(
        repartition_small_input(responses, "response_id"), wrapped=wrapped
    )
    return parsed.withColumn(
        "answer", when(get("wrapped", 1) == array(marker), get("wrapped", 0))
    )


def _parse_record_array() -> Column:
    return _parse_json(get("answer", 1), "[", "array<string>")


def _parse_json(text: Column, opening: str, schema: StructType | str) -> Column:
    return from_json(when(text.startswith(opening), text), schema, _JSON_PARSER_OPTIONS)
