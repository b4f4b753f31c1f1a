"""Parsers for JSON and XML bodies that may be truncated or malformed."""

from collections.abc import Iterable
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpanel.functions.numeric import ColumnOrName, finite_or_null

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def parse_wrapped_json(body: ColumnOrName) -> Column:
    """Parse ``{"document": body, "whole": true}`` into a variant for `extract_json_fields`.

    Spark stops parsing after the first JSON value. Adding a sentinel field after the body makes
    it detect trailing text.
    """
    return F.try_parse_json(
        F.concat(F.lit('{"document":'), body, F.lit(',"whole":true}'))
    )


def extract_json_fields(
    wrapped_json: ColumnOrName, path: str, fields: Iterable[str]
) -> Column:
    """Extract ``fields`` at ``path`` from a `parse_wrapped_json` result, as a struct of variants.

    Returns null if the document is invalid or has no object at that path.
    """
    fields_ddl = ", ".join(f"{name}: variant" for name in fields)
    is_complete = F.try_variant_get(wrapped_json, "$.whole", "boolean")
    return F.when(
        is_complete,
        F.try_variant_get(wrapped_json, f"$.document.{path}", f"struct<{fields_ddl}>"),
    )


def parse_json_number(
    value: Column, missing_default: float, blank_default: float | None
) -> Column:
    """Parse a variant that holds a JSON number or a decimal string as a double.

    Returns ``missing_default`` for a missing value or JSON null, ``blank_default`` for a blank
    string, and null for any other non-numeric value.
    """
    text = F.trim(value.try_cast("string"))
    may_be_number = text.rlike(_DECIMAL_PATTERN) | (
        F.schema_of_variant(value) != "STRING"
    )
    return (
        F.when(text.isNull(), missing_default)
        .when(text == "", F.lit(blank_default).cast("double"))
        .when(may_be_number, finite_or_null(text.try_cast("double")))
    )


def extract_xml_texts(body: ColumnOrName, tag: str) -> Column:
    """Extract the text of every ``tag`` element below the root, in document order.

    An empty element yields an empty string, and a malformed body yields null. This uses a pandas
    UDF because Spark's ``xpath`` is several times slower and fails the whole job on malformed
    XML. ``from_xml`` cannot validate the body first, as it accepts text after the root element.
    """

    def parse_texts(document: str) -> list[str] | None:
        try:
            root = ElementTree.fromstring(document)
        except (ElementTree.ParseError, ValueError):
            return None
        return [node.text or "" for node in root.iter(tag) if node is not root]

    @F.pandas_udf("array<string>")
    def element_texts(documents: pd.Series) -> pd.Series:
        return pd.Series(
            [parse_texts(text) if text else None for text in documents], dtype=object
        )

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and parse twice.
    return element_texts.asNondeterministic()(body)
