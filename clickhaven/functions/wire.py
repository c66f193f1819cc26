"""Wire JSON of event messages: strict decoding, reject reasons and encoding.

Decoding runs on the JVM with Spark's variant parser. The payload is parsed
once, wrapped as ``[payload,"<MD5 of the payload>"]``: the wrapper makes text
after the object (which a plain parse would silently ignore) a parse error or
a visible extra element, and no payload can hold its own digest to hide it. The JSON kind of each wire key is then read with
``schema_of_variant``, so a quoted number, a float or an out-of-range
integer is told apart from a proper 64-bit integer, and a number is told
apart from a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickhaven import schemas
from clickhaven.functions.calendar import MAX_MS_EXCLUSIVE as MAX_TIMESTAMP_MS_EXCLUSIVE
from clickhaven.functions.calendar import MIN_MS as MIN_TIMESTAMP_MS
from clickhaven.functions.calendar import floor_div
from clickhaven.functions.ids import TICKS_PER_MS, UUID_EPOCH_OFFSET_TICKS

INT32_MIN, INT32_MAX = -2_147_483_648, 2_147_483_647

# Reject reasons, in the order they are tested; the first that applies wins.
EMPTY_PAYLOAD = "empty_payload"
MALFORMED_JSON = "malformed_json"
MISSING_TIMESTAMP = "missing_timestamp"
TIMESTAMP_OUT_OF_RANGE = "timestamp_out_of_range"
MISSING_LOCATION = "missing_location"
PRODUCT_ID_OVERFLOW = "product_id_overflow"

_WRAPPED = "__wire_wrapped"
_OBJ = "$[0]"


def _kind(path: str) -> Column:
    """JSON kind at ``path`` of the wrapped payload: BIGINT, STRING, VOID, ... or NULL if absent."""
    return F.expr(f"schema_of_variant(variant_get({_WRAPPED}, '{path}', 'variant'))")


def _get(path: str, spark_type: str) -> Column:
    return F.expr(f"try_variant_get({_WRAPPED}, '{path}', '{spark_type}')")


def _is_object_payload(payload: Column) -> Column:
    # The wrapped parse succeeded, the object is the only element before the
    # digest, and the payload starts with '{' (so element 0 is an object).
    wrapped = F.col(_WRAPPED)
    return (
        wrapped.isNotNull()
        & payload.rlike(r"^[ \t\n\r]*\{")
        & F.coalesce(_get("$[1]", "string") == F.md5(payload.cast("binary")), F.lit(False))
        & F.expr(f"variant_get({_WRAPPED}, '$[2]', 'variant')").isNull()
    )


def _key_ok(key: str, spark_type: str) -> Column:
    """The wire key is absent, null, or of the declared kind."""
    kind = _kind(f"{_OBJ}.{key}")
    absent = kind.isNull() | (kind == F.lit("VOID"))
    if spark_type == "string":
        return absent | (kind == F.lit("STRING"))
    ok_int = kind == F.lit("BIGINT")
    if spark_type == "int":
        value = _get(f"{_OBJ}.{key}", "bigint")
        ok_int = ok_int & value.between(INT32_MIN, INT32_MAX)
    return absent | F.coalesce(ok_int, F.lit(False))


def with_decoded(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``parsed``, ``reason`` and the typed wire columns (camelCase) to ``df``.

    ``parsed`` is true when the payload is exactly one JSON object whose wire
    keys hold the declared kinds; otherwise every wire column is NULL.
    ``reason`` is NULL for a storable event, else the first reject reason.

    The payload is parsed once per row. The decoded record is emitted by a
    generator (``inline`` of a one-element array), so a later filter on
    ``reason`` or a wire column stays above the decoding instead of being
    pushed down with the parse copied into it.
    """
    p = F.col(payload)
    df = df.withColumn(_WRAPPED, _wrapped_parse(payload))
    parsed = _is_object_payload(p)
    for field in schemas.WIRE.fields:
        parsed = parsed & _key_ok(field.name, field.dataType.simpleString())
    df = df.withColumn("parsed", F.coalesce(parsed, F.lit(False)))

    def typed(name: str) -> Column:
        spark_type = schemas.WIRE[name].dataType.simpleString()
        return F.when(F.col("parsed"), _get(f"{_OBJ}.{name}", spark_type))

    record = F.struct(
        *[typed(f.name).alias(f.name) for f in schemas.WIRE.fields],
        reject_reason(p, F.col("parsed"), typed("timestamp"), typed("location"), typed("productId")).alias(
            "reason"
        ),
    )
    base = [c for c in df.columns if c != _WRAPPED]
    return df.select(*base, F.inline(F.array(record)))


def _wrapped_parse(payload: str) -> Column:
    digest = F.md5(F.col(payload).cast("binary"))
    return F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit(',"'), digest, F.lit('"]')))


def reject_reason(payload: Column, parsed: Column, ts: Column, location: Column, product_id: Column) -> Column:
    """The first reason a delivery cannot be stored, or NULL when it can."""
    return (
        F.when(payload.isNull() | (F.length(payload) == 0), F.lit(EMPTY_PAYLOAD))
        .when(~parsed, F.lit(MALFORMED_JSON))
        .when(ts.isNull(), F.lit(MISSING_TIMESTAMP))
        .when(
            (ts < F.lit(MIN_TIMESTAMP_MS)) | (ts >= F.lit(MAX_TIMESTAMP_MS_EXCLUSIVE)),
            F.lit(TIMESTAMP_OUT_OF_RANGE),
        )
        .when(location.isNull(), F.lit(MISSING_LOCATION))
        .when(~product_id.between(INT32_MIN, INT32_MAX), F.lit(PRODUCT_ID_OVERFLOW))
    )


def with_repaired(df: DataFrame, payload: str, repaired: str) -> DataFrame:
    """Add ``repaired``: the message with the faults mended that leave its values known.

    An integer key that holds digits as text gets the integer. A missing or
    impossible timestamp becomes the producer's clock in ``transactionId``. The
    result has the wire keys only; it is NULL where the payload isn't one JSON
    object or an integer key holds anything else.
    """
    df = df.withColumn(_WRAPPED, _wrapped_parse(payload))
    sound = _is_object_payload(F.col(payload))
    values = {}
    for field in schemas.WIRE.fields:
        path = f"{_OBJ}.{field.name}"
        kind = _kind(path)
        value = F.to_json(F.expr(f"variant_get({_WRAPPED}, '{path}', 'variant')"))
        if field.dataType.simpleString() != "string":
            # JSON allows no leading zeros.
            digits = F.regexp_replace(F.regexp_extract(value, r'^"(-?[0-9]+)"$', 1), r"^(-?)0+(?=[0-9])", "$1")
            value = F.when(kind == "BIGINT", value).when((kind == "STRING") & (digits != ""), digits)
            sound = sound & (kind.isNull() | (kind == "VOID") | value.isNotNull())
        values[field.name] = value
    df = df.select("*", F.inline(F.array(F.struct(sound.alias("__sound"), F.struct(*[v.alias(k) for k, v in values.items()]).alias("__values")))))
    found = {k: F.col(f"__values.{k}") for k in values}
    sent, ticks = found["timestamp"].try_cast("long"), found["transactionId"].try_cast("long")
    impossible = (sent < MIN_TIMESTAMP_MS) | (sent >= MAX_TIMESTAMP_MS_EXCLUSIVE)
    clock = floor_div(ticks - F.lit(UUID_EPOCH_OFFSET_TICKS), TICKS_PER_MS).cast("string")
    usable = ticks >= F.lit(UUID_EPOCH_OFFSET_TICKS)
    found["timestamp"] = F.when((found["timestamp"].isNull() | impossible) & usable, clock).otherwise(found["timestamp"])
    members = [F.concat(F.lit(f'"{k}":'), v) for k, v in found.items()]
    text = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    return df.withColumn(repaired, F.when(F.col("__sound"), text)).drop(_WRAPPED, "__sound", "__values")


# --- encoding -------------------------------------------------------------

# Characters below U+0020 are written as \u00xx with lower-case hex digits.
_CONTROL_CHARS = [chr(i) for i in range(0x20)]


def json_string(c: Column) -> Column:
    """``c`` as a JSON string literal: only the quote, backslash and control characters are escaped."""
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    with_controls = escaped
    for ch in _CONTROL_CHARS:
        with_controls = F.replace(with_controls, F.lit(ch), F.lit(f"\\u{ord(ch):04x}"))
    # Control characters are rare: take the long path only when one occurs.
    return F.concat(
        F.lit('"'),
        F.when(c.rlike("[\\x00-\\x1f]"), with_controls).otherwise(escaped),
        F.lit('"'),
    )


def encode_event(values: dict[str, Column]) -> Column:
    """One JSON object with the wire keys in wire order; NULL values are omitted.

    ``values`` maps each wire key to a column of its wire type (``timestamp``
    as epoch milliseconds). No white space between tokens, integers in
    plain decimal, '&' and non-ASCII text unescaped.
    """
    members = []
    for field in schemas.WIRE.fields:
        v = values[field.name]
        if field.dataType.simpleString() == "string":
            rendered = json_string(v)
        else:
            rendered = v.cast("long").cast("string")
        members.append(F.when(v.isNotNull(), F.concat(F.lit(f'"{field.name}":'), rendered)))
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def raw_to_wire(df: DataFrame) -> dict[str, Column]:
    """Wire values of raw table rows (timestamp as epoch ms)."""
    out = {}
    for wire_key, raw_col in schemas.WIRE_TO_RAW.items():
        c = F.col(raw_col)
        out[wire_key] = F.unix_millis(c) if wire_key == "timestamp" else c
    return out


# --- kinds for schema inference -------------------------------------------


def top_level_kinds(df: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per top-level key of each payload that is exactly one JSON object.

    Columns: ``field`` (the key) and ``kind`` (the variant kind of its value:
    BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<...>, ARRAY<...>).
    Other payloads give no rows (the map to explode is NULL).
    """
    df = df.select(F.col(payload).alias("_p"), _wrapped_parse(payload).alias(_WRAPPED))
    obj = F.when(
        _is_object_payload(F.col("_p")),
        F.expr(f"try_variant_get({_WRAPPED}, '$[0]', 'map<string, variant>')"),
    )
    return df.select(F.explode(obj).alias("field", "value")).select(
        "field", F.expr("schema_of_variant(value)").alias("kind")
    )
