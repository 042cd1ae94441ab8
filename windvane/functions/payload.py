"""Column functions that read a current-weather response body.

A body is parsed once into a VARIANT, which keeps the exact kind of every JSON
value (integer, decimal, double, text, null, object).  That is what the
validity rules need: an integral literal is fine for a decimal field, while a
fraction for an integer field or text for a number makes the body malformed.
One cast then takes out the objects that hold measures, as maps; every rule
and value reads these, since a path lookup in the VARIANT costs far more.
Everything here is a JVM-side Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared measure fields: output column, JSON path, value kind.
DECLARED_FIELDS: list[tuple[str, str, str]] = [
    ("temp", "$.main.temp", "number"),
    ("feels_like", "$.main.feels_like", "number"),
    ("temp_min", "$.main.temp_min", "number"),
    ("temp_max", "$.main.temp_max", "number"),
    ("pressure", "$.main.pressure", "integer"),
    ("humidity", "$.main.humidity", "integer"),
    ("sea_level", "$.main.sea_level", "integer"),
    ("grnd_level", "$.main.grnd_level", "integer"),
    ("speed", "$.wind.speed", "number"),
    ("deg", "$.wind.deg", "integer"),
    ("gust", "$.wind.gust", "number"),
    ("clouds", "$.clouds.all", "integer"),
    ("rain", "$.rain.1h", "number"),
    ("snow", "$.snow.1h", "number"),
]

# Keys of main and wind that have a column of their own; any other numeric
# key of those objects goes to the extra map.
MAIN_KEYS = ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity", "sea_level", "grnd_level"]
WIND_KEYS = ["speed", "deg", "gust"]

# Reject reasons, in the order they are tested.
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"

# The payload: the objects of a body that hold measures, each NULL if absent or not an object.
_PAYLOAD_TYPE = "struct<" + ",".join(f"{name}:map<string,variant>" for name in ("main", "wind", "clouds", "rain", "snow")) + ">"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_JSON_NULL = "VOID"


def parse_payload(body: Column) -> Column:
    """Body text to its objects of measures; NULL when the text is not a complete JSON object."""
    return F.try_variant_get(F.try_parse_json(body), "$", _PAYLOAD_TYPE)


def _field(payload: Column, path: str) -> Column:
    """The value at ``path`` as a VARIANT; NULL when absent."""
    _, name, key = path.split(".")
    return payload[name][key]


def _kind(payload: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``VOID`` for JSON null, NULL when absent)."""
    return F.schema_of_variant(_field(payload, path))


def _is_number_kind(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def _kind_ok(kind: Column, expected: str) -> Column:
    if expected == "integer":
        return kind.isin(*_INTEGER_KINDS, _JSON_NULL)
    return _is_number_kind(kind) | (kind == _JSON_NULL)


def has_wrong_kind(payload: Column) -> Column:
    """True when any declared field holds a value of the wrong kind."""
    bad = F.lit(False)
    for _, path, expected in DECLARED_FIELDS:
        kind = _kind(payload, path)
        bad = bad | (kind.isNotNull() & ~_kind_ok(kind, expected))
    return bad


def lacks_required(payload: Column) -> Column:
    """True when main or wind is not an object, or clouds.all has no value."""
    clouds_kind = _kind(payload, "$.clouds.all")
    return (
        payload["main"].isNull()
        | payload["wind"].isNull()
        | clouds_kind.isNull()
        | (clouds_kind == _JSON_NULL)
    )


def reject_reason(status: Column, payload: Column) -> Column:
    """First failing rule of a response, or NULL for a usable one.

    The three tests are evaluated side by side and the first true one is
    picked with ``array_position``.  A ``CASE WHEN`` chain would put the body
    parse only in conditional branches, where Spark's common-subexpression
    elimination does not reach, and the body would be parsed again for every
    field test (about 45 times per row instead of once).
    """
    tests = F.array(
        status.isNull() | (status != 200),
        payload.isNull() | has_wrong_kind(payload),
        lacks_required(payload),
    )
    labels = F.array(F.lit(HTTP_ERROR), F.lit(MALFORMED), F.lit(MISSING_FIELD))
    return F.get(labels, F.array_position(tests, F.lit(True)) - 1)


def measure(payload: Column, name: str) -> Column:
    """One declared measure, typed; NULL when absent or JSON null.

    Decimals become doubles by way of their text: the value is the same, and
    the direct cast of a VARIANT prepares a conversion anew for every value.
    """
    for column, path, expected in DECLARED_FIELDS:
        if column == name:
            value = _field(payload, path)
            if expected == "integer":
                return F.try_variant_get(value, "$", "bigint")
            return F.try_variant_get(value, "$", "string").try_cast("double")
    raise KeyError(name)


def _numeric_extras(obj: Column, declared: list[str]) -> Column:
    declared_keys = F.array(*[F.lit(k) for k in declared])
    kept = F.map_filter(
        obj,
        lambda k, v: ~F.array_contains(declared_keys, k)
        & _is_number_kind(F.schema_of_variant(v)),
    )
    return F.transform_values(kept, lambda k, v: v.cast("double"))


def extra_measures(payload: Column) -> Column:
    """Undeclared numeric keys of main and wind as ``map<string,double>``.

    A key present in both objects takes wind's value, as a merge of main and
    then wind would.  Empty when there are none.
    """
    main_extra = _numeric_extras(payload["main"], MAIN_KEYS)
    wind_extra = _numeric_extras(payload["wind"], WIND_KEYS)
    # The merge lambda uses only its own arguments.  A lambda that refers to
    # another column expression (say, filtering main's keys by wind's map) can
    # see that expression as NULL once Spark hoists it as a common
    # subexpression, and then silently drops main's keys.
    return F.map_zip_with(main_extra, wind_extra, lambda k, m, w: F.coalesce(w, m))
