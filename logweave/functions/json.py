"""JSON record decoding and encoding as column expressions.

Two decoding regimes are used by the logs:

* **strict** (typed records such as widgets): the value must be one JSON
  object whose field names are all known (exact case); string fields may
  be missing or null; an integer field accepts a JSON integer or a string
  holding a decimal integer, reads missing/null as 0, and anything else
  makes the record invalid.  A null value is a deletion, not an error.
* **lenient** (declared SQL streams): field names match in any case,
  unknown fields are ignored, an integer field that is not a JSON integer
  reads as null, and a value that is not one JSON object is skipped.

Both parse with Spark's VARIANT functions so the token type of each field
is known without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_BAD_FOR_STRING = ("OBJECT", "ARRAY")


def variant_type(v: Column) -> Column:
    # Type name of a variant value; the leading word is enough (OBJECT<...>, ARRAY<...>).
    return F.regexp_extract(F.call_function("schema_of_variant", v), r"^([A-Z]+)", 1)


def _field(v: Column, name: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit(f"$.{name}"))


def parse(value: Column) -> Column:
    """Parse JSON text into a VARIANT (null when it is not valid JSON).

    Add it as its own column before decoding, so each value is parsed once
    however many fields are read from it.
    """
    return F.call_function("try_parse_json", value)


def strict_record(value: Column, string_fields: list[str], int_fields: list[str],
                  parsed: Column | None = None) -> Column:
    """Decode a JSON text column with the strict rules.

    Returns a struct ``(deleted, valid, <fields>)``: a null value is a valid
    deletion with null fields; an invalid record has null fields.
    ``parsed`` is ``parse(value)`` when already computed.
    """
    known = string_fields + int_fields
    v = parsed if parsed is not None else parse(value)
    keys = F.json_object_keys(value)
    is_object = v.isNotNull() & (variant_type(v) == "OBJECT") & keys.isNotNull()
    only_known = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in known]))) == 0
    ok = is_object & only_known
    out = {}
    for name in string_fields:
        x = _field(v, name)
        t = variant_type(x)
        ok = ok & (x.isNull() | ~t.isin(*_BAD_FOR_STRING))
        out[name] = F.when(t == "VOID", F.lit(None).cast("string")).otherwise(
            F.call_function("try_variant_get", x, F.lit("$"), F.lit("string")))
    for name in int_fields:
        x = _field(v, name)
        t = variant_type(x)
        s = F.call_function("try_variant_get", x, F.lit("$"), F.lit("string"))
        from_int = F.when(t.isin(*_INT_TYPES),
                          F.call_function("try_variant_get", x, F.lit("$"), F.lit("int")))
        from_str = F.when((t == "STRING") & s.rlike(r"^-?[0-9]+$"),
                          s.try_cast("int"))
        missing = x.isNull() | (t == "VOID")
        val = F.when(missing, F.lit(0)).otherwise(F.coalesce(from_int, from_str))
        ok = ok & val.isNotNull()
        out[name] = val
    deleted = value.isNull()
    valid = deleted | F.coalesce(ok, F.lit(False))
    fields = [F.when(valid & ~deleted, c).alias(n) for n, c in out.items()]
    return F.struct(deleted.alias("deleted"), valid.alias("valid"), *fields)


def _name_is(name: str):
    def pred(k, _v):
        return F.lower(k) == F.lit(name)
    return pred


def lenient_record(value: Column, string_fields: list[str], int_fields: list[str],
                   parsed: Column | None = None) -> Column:
    """Decode a JSON text column with the lenient rules (null when not one object)."""
    v = parsed if parsed is not None else parse(value)
    m = F.call_function("try_variant_get", v, F.lit("$"), F.lit("map<string,variant>"))
    out = []
    for name in string_fields + int_fields:
        picked = F.try_element_at(F.map_values(F.map_filter(m, _name_is(name))), F.lit(1))
        if name in string_fields:
            c = F.when(variant_type(picked) != "VOID",
                       F.call_function("try_variant_get", picked, F.lit("$"), F.lit("string")))
        else:
            c = F.when(variant_type(picked).isin(*_INT_TYPES),
                       F.call_function("try_variant_get", picked, F.lit("$"), F.lit("int")))
        out.append(c.alias(name))
    return F.when(m.isNotNull(), F.struct(*out))


def is_json_object(value: Column) -> Column:
    v = F.call_function("try_parse_json", value)
    return F.coalesce(v.isNotNull() & (variant_type(v) == "OBJECT"), F.lit(False))


def to_json_all_fields(record: Column) -> Column:
    """Compact JSON text of a struct that writes every field, nulls included."""
    return F.to_json(record, {"ignoreNullFields": "false"})
