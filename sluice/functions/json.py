"""JSON encoding of raw records and strict checking of JSON record payloads.

A JSON payload is a valid raw record when it is an object whose fields are among the six raw
fields (``FullAddress`` an object whose fields are among its five), strings where strings
belong, ``PostalCode`` a JSON integer >= 0, and ``_CustomerID`` a non-empty string. Missing
fields and JSON nulls decode as NULL. The checks run on Spark's variant type, so a payload
is parsed once, JVM-side, with no Python in the loop.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.names import col
from sluice.schemas import ADDRESS_FIELDS, RAW_COLUMNS

_STRING_FIELDS = ("CompanyName", "ContactName", "ContactTitle", "Phone")
_ADDRESS_STRINGS = ("Address", "City", "Country", "Region")


def parse_whole_json(text: Column) -> Column:
    """The text as a variant, or NULL unless it is one JSON value and nothing else.

    ``try_parse_json`` stops after the first value. Text that follows it breaks the value's use
    as the only element of an array or as the only field of an object.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    member = F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}"))).isNotNull()
    return F.when(alone & member, F.try_parse_json(text))


def record_to_json(prefix: str = "") -> Column:
    """The six raw columns as one JSON object; NULL fields (and a NULL address) are omitted."""
    return F.to_json(F.struct(*[col(prefix + c).alias(c) for c in RAW_COLUMNS]))


def _all(conds: list[Column]) -> Column:
    return functools.reduce(lambda a, b: a & b, conds)


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _absent_or(kind: Column, *allowed: str) -> Column:
    return kind.isNull() | kind.isin("VOID", *allowed)


def _only_keys(obj_json: Column, allowed) -> Column:
    keys = F.json_object_keys(obj_json)
    return F.size(F.array_except(keys, F.array(*[F.lit(k) for k in allowed]))) == 0


def json_record(text: Column, v: Column | None = None) -> tuple[Column, Column]:
    """``(valid, record)`` for a JSON payload given as text.

    ``v`` is the payload already parsed with :func:`parse_whole_json` (pass a column computed in an
    earlier projection so it is parsed once). ``valid`` is true only for a payload meeting
    the rules above (never NULL); ``record`` is the decoded raw record struct, meaningful
    where ``valid`` holds.
    """
    if v is None:
        v = parse_whole_json(text)
    top = F.schema_of_variant(v)
    is_object = F.coalesce(top.startswith("OBJECT"), F.lit(False))
    addr = F.variant_get(v, "$.FullAddress", "variant")
    addr_kind = F.schema_of_variant(addr)
    addr_is_object = F.coalesce(addr_kind.startswith("OBJECT"), F.lit(False))
    postal_kind = _kind(v, "$.FullAddress.PostalCode")
    postal_ok = _absent_or(postal_kind) | (
        (postal_kind == "BIGINT") & (F.variant_get(v, "$.FullAddress.PostalCode", "bigint") >= 0)
    )
    addr_ok = _absent_or(addr_kind) | (
        addr_is_object
        & _only_keys(F.to_json(addr), ADDRESS_FIELDS)
        & _all([_absent_or(_kind(v, f"$.FullAddress.{f}"), "STRING") for f in _ADDRESS_STRINGS])
        & postal_ok
    )
    cid_kind = _kind(v, "$._CustomerID")
    cid = F.variant_get(v, "$._CustomerID", "string")
    strings_ok = _all([_absent_or(_kind(v, f"$.{f}"), "STRING") for f in _STRING_FIELDS])
    valid = F.coalesce(
        is_object
        & _only_keys(text, RAW_COLUMNS)
        & strings_ok
        & addr_ok
        & (cid_kind == "STRING")
        & (F.length(cid) > 0),
        F.lit(False),
    )
    address = F.when(
        addr_is_object,
        F.struct(
            *[
                F.variant_get(v, f"$.FullAddress.{f}", "bigint" if f == "PostalCode" else "string").alias(f)
                for f in ADDRESS_FIELDS
            ]
        ),
    )
    record = F.struct(
        *[F.variant_get(v, f"$.{c}", "string").alias(c) for c in ("CompanyName", "ContactName", "ContactTitle")],
        address.alias("FullAddress"),
        F.variant_get(v, "$.Phone", "string").alias("Phone"),
        cid.alias("_CustomerID"),
    )
    return valid, record
