"""A small BSON codec, written from the public BSON specification.

It converts one document at a time and is meant to be called inside Spark
tasks (Arrow-batched pandas UDFs in ``recordflow.operators.documents``);
it never sees more than one value. Three operations:

* ``to_json(data, dialect)``: BSON bytes to compact JSON text that keeps
  field order and leaves non-ASCII text unescaped. ``strict`` keeps type
  tags (``$numberLong``, ``$date`` millis, ...); ``plain`` writes int64 as
  a bare number, datetimes as ISO-8601 UTC text and timestamps as
  ``{"$ts":s,"$inc":n}``.
* ``from_json(text)``: a JSON object in either dialect to BSON bytes.
* ``parse(data)``: BSON bytes to a list of ``(name, type_code, value)``.

A value is valid only when it is exactly one document: the declared length
equals the byte count, it ends in a zero byte, every element has a known
type byte and consistent lengths, and every string is UTF-8 ending in NUL.
Any fault raises ``BsonError``.
"""

from __future__ import annotations

import base64
import json
import math
import struct
from datetime import datetime, timedelta, timezone
from json.encoder import encode_basestring as _json_str

# BSON element type bytes (public specification) and the names used for them.
TYPE_NAMES = {
    0x01: "double",
    0x02: "string",
    0x03: "document",
    0x04: "array",
    0x05: "binary",
    0x06: "undefined",
    0x07: "objectId",
    0x08: "bool",
    0x09: "date",
    0x0A: "null",
    0x0B: "regex",
    0x0C: "dbPointer",
    0x0D: "javascript",
    0x0E: "symbol",
    0x0F: "javascriptWithScope",
    0x10: "int32",
    0x11: "timestamp",
    0x12: "int64",
    0x13: "decimal128",
    0xFF: "minKey",
    0x7F: "maxKey",
}

_I32 = struct.Struct("<i")
_U32 = struct.Struct("<I")
_I64 = struct.Struct("<q")
_F64 = struct.Struct("<d")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_INT32 = (-(2**31), 2**31 - 1)
_INT64 = (-(2**63), 2**63 - 1)


class BsonError(ValueError):
    """The bytes are not exactly one valid BSON document, or JSON cannot convert."""


class ObjectId(bytes):
    pass


class Regex(tuple):
    pass


class Timestamp(tuple):
    """``(seconds, increment)``."""


class Int64(int):
    pass


class Binary(tuple):
    """``(subtype, data)``."""


class Special(tuple):
    """Rare types kept as ``(type_code, payload)``."""


class UtcDatetime(int):
    """Milliseconds since the epoch."""


# ---------------------------------------------------------------- decoding


def _cstring(data: bytes, pos: int, end: int) -> tuple[str, int]:
    nul = data.find(b"\x00", pos, end)
    if nul < 0:
        raise BsonError(f"unterminated name at byte {pos}")
    try:
        return data[pos:nul].decode("utf-8"), nul + 1
    except UnicodeDecodeError as e:
        raise BsonError(f"name is not UTF-8 at byte {pos}") from e


def _string(data: bytes, pos: int, end: int) -> tuple[str, int]:
    if pos + 4 > end:
        raise BsonError(f"string length cut off at byte {pos}")
    (n,) = _I32.unpack_from(data, pos)
    if n < 1 or pos + 4 + n > end:
        raise BsonError(f"bad string length {n} at byte {pos}")
    if data[pos + 3 + n] != 0:
        raise BsonError(f"string not NUL-terminated at byte {pos}")
    try:
        return data[pos + 4 : pos + 3 + n].decode("utf-8"), pos + 4 + n
    except UnicodeDecodeError as e:
        raise BsonError(f"string is not UTF-8 at byte {pos}") from e


def _need(pos: int, n: int, end: int) -> None:
    if pos + n > end:
        raise BsonError(f"value cut off at byte {pos}")


# Documents and arrays inside one another; deeper ones are errors. Document stores take no more either.
MAX_DEPTH = 100


def _deeper(depth: int) -> int:
    if depth >= MAX_DEPTH:
        raise BsonError(f"nested more than {MAX_DEPTH} levels deep")
    return depth + 1


def _document(data: bytes, pos: int, end: int, depth: int = 0) -> tuple[list, int]:
    """Parse the document starting at ``pos`` that must end by ``end``."""
    depth = _deeper(depth)
    if pos + 5 > end:
        raise BsonError(f"document cut off at byte {pos}")
    (n,) = _I32.unpack_from(data, pos)
    if n < 5 or pos + n > end:
        raise BsonError(f"bad document length {n} at byte {pos}")
    stop = pos + n - 1
    if data[stop] != 0:
        raise BsonError(f"document at byte {pos} does not end in a zero byte")
    items = []
    p = pos + 4
    while p < stop:
        t = data[p]
        name, p = _cstring(data, p + 1, stop)
        value, p = _value(data, t, p, stop, depth)
        items.append((name, t, value))
    if p != stop:
        raise BsonError(f"element overruns its document at byte {p}")
    return items, pos + n


def _value(data: bytes, t: int, p: int, end: int, depth: int):
    if t == 0x01:
        _need(p, 8, end)
        return _F64.unpack_from(data, p)[0], p + 8
    if t in (0x02, 0x0D, 0x0E):
        s, p = _string(data, p, end)
        return (s if t == 0x02 else Special((t, s))), p
    if t in (0x03, 0x04):
        return _document(data, p, end, depth)
    if t == 0x05:
        _need(p, 5, end)
        (n,) = _I32.unpack_from(data, p)
        if n < 0 or p + 5 + n > end:
            raise BsonError(f"bad binary length {n} at byte {p}")
        return Binary((data[p + 4], bytes(data[p + 5 : p + 5 + n]))), p + 5 + n
    if t in (0x06, 0x0A, 0xFF, 0x7F):
        return (None if t == 0x0A else Special((t, None))), p
    if t == 0x07:
        _need(p, 12, end)
        return ObjectId(data[p : p + 12]), p + 12
    if t == 0x08:
        _need(p, 1, end)
        if data[p] not in (0, 1):
            raise BsonError(f"bad boolean byte at {p}")
        return data[p] == 1, p + 1
    if t == 0x09:
        _need(p, 8, end)
        return UtcDatetime(_I64.unpack_from(data, p)[0]), p + 8
    if t == 0x0B:
        pattern, p = _cstring(data, p, end)
        options, p = _cstring(data, p, end)
        return Regex((pattern, options)), p
    if t == 0x0C:
        ref, p = _string(data, p, end)
        _need(p, 12, end)
        return Special((t, (ref, ObjectId(data[p : p + 12])))), p + 12
    if t == 0x0F:
        _need(p, 4, end)
        (n,) = _I32.unpack_from(data, p)
        if n < 14 or p + n > end:
            raise BsonError(f"bad code-with-scope length at byte {p}")
        code, q = _string(data, p + 4, p + n)
        scope, q = _document(data, q, p + n, depth)
        if q != p + n:
            raise BsonError(f"code-with-scope length mismatch at byte {p}")
        return Special((t, (code, scope))), q
    if t == 0x10:
        _need(p, 4, end)
        return _I32.unpack_from(data, p)[0], p + 4
    if t == 0x11:
        _need(p, 8, end)
        inc, secs = struct.unpack_from("<II", data, p)
        return Timestamp((secs, inc)), p + 8
    if t == 0x12:
        _need(p, 8, end)
        return Int64(_I64.unpack_from(data, p)[0]), p + 8
    if t == 0x13:
        _need(p, 16, end)
        return Special((t, bytes(data[p : p + 16]))), p + 16
    raise BsonError(f"unknown type byte 0x{t:02x} at byte {p}")


def parse(data: bytes) -> list:
    """Elements ``(name, type_code, value)`` of exactly one document."""
    if data is None:
        raise BsonError("no value")
    data = bytes(data)
    if len(data) < 5:
        raise BsonError("shorter than the smallest document")
    (n,) = _I32.unpack_from(data, 0)
    if n != len(data):
        raise BsonError(f"declared length {n} differs from the {len(data)} bytes present")
    items, _ = _document(data, 0, len(data))
    return items


def is_document(data: bytes) -> bool:
    """Whether ``data`` is exactly one valid document."""
    try:
        parse(data)
    except BsonError:
        return False
    return True


def split_documents(data: bytes) -> tuple[list[bytes], str | None]:
    """Cut back-to-back documents by their length prefixes.

    Returns the valid documents before the first fault and the fault's
    description (None when the bytes split exactly).
    """
    data = bytes(data)
    docs, pos = [], 0
    while pos < len(data):
        if pos + 4 > len(data):
            return docs, f"length prefix cut off at byte {pos}"
        (n,) = _I32.unpack_from(data, pos)
        if n < 5 or pos + n > len(data):
            return docs, f"bad document length {n} at byte {pos}"
        try:
            parse(data[pos : pos + n])
        except BsonError as e:
            return docs, f"document at byte {pos}: {e}"
        docs.append(data[pos : pos + n])
        pos += n
    return docs, None


# ---------------------------------------------------------------- BSON to JSON


def _iso(millis: int) -> str | None:
    """UTC text of a moment, or None outside years 1 to 9999; a year before 1000 has no leading zeros."""
    dt = _millis_to_naive(millis)
    return None if dt is None else dt.isoformat(timespec="milliseconds").lstrip("0") + "Z"


def _dec128_text(raw: bytes) -> str:
    low, high = struct.unpack("<QQ", raw)
    sign = "-" if high >> 63 else ""
    if (high >> 58) & 0x1F == 0x1F:
        return "NaN"
    if (high >> 58) & 0x1F == 0x1E:
        return sign + "Infinity"
    if (high >> 61) & 0x3 == 0x3:
        exp = (high >> 47) & 0x3FFF
        coeff = 0
    else:
        exp = (high >> 49) & 0x3FFF
        coeff = ((high & ((1 << 49) - 1)) << 64) | low
    exp -= 6176
    digits = str(coeff)
    if exp == 0:
        return sign + digits
    if exp > 0:
        return f"{sign}{digits}E+{exp}"
    if -exp < len(digits):
        return f"{sign}{digits[:exp]}.{digits[exp:]}"
    return f"{sign}0.{'0' * (-exp - len(digits))}{digits}"


def _text(t: int, v, plain: bool) -> str:
    """JSON text of one value."""
    if t == 0x01:
        if math.isnan(v) or math.isinf(v):
            text = "NaN" if math.isnan(v) else ("Infinity" if v > 0 else "-Infinity")
            return '{"$numberDouble":"' + text + '"}'
        return repr(v)
    if t == 0x02:
        return _json_str(v)
    if t == 0x03:
        return _doc_text(v, plain)
    if t == 0x04:
        return "[" + ",".join([_text(ct, cv, plain) for _, ct, cv in v]) + "]"
    if t == 0x05:
        sub, raw = v
        return '{"$binary":"' + base64.b64encode(raw).decode("ascii") + f'","$type":"{sub:02x}"' + "}"
    if t == 0x07:
        return '{"$oid":"' + v.hex() + '"}'
    if t == 0x08:
        return "true" if v else "false"
    if t == 0x09:
        iso = _iso(v) if plain else None
        return '{"$date":' + (f'"{iso}"' if iso is not None else str(int(v))) + "}"
    if t == 0x0A:
        return "null"
    if t == 0x0B:
        return '{"$regex":' + _json_str(v[0]) + ',"$options":' + _json_str(v[1]) + "}"
    if t == 0x10:
        return str(v)
    if t == 0x11:
        secs, inc = v
        return f'{{"$ts":{secs},"$inc":{inc}}}' if plain else f'{{"$timestamp":{{"t":{secs},"i":{inc}}}}}'
    if t == 0x12:
        return str(int(v)) if plain else '{"$numberLong":"' + str(int(v)) + '"}'
    return _special_text(t, v[1], plain)


def _special_text(t: int, payload, plain: bool) -> str:
    if t == 0x06:
        return '{"$undefined":true}'
    if t == 0xFF:
        return '{"$minKey":1}'
    if t == 0x7F:
        return '{"$maxKey":1}'
    if t == 0x0D:
        return '{"$code":' + _json_str(payload) + "}"
    if t == 0x0E:
        return '{"$symbol":' + _json_str(payload) + "}"
    if t == 0x0F:
        code, scope = payload
        return '{"$code":' + _json_str(code) + ',"$scope":' + _doc_text(scope, plain) + "}"
    if t == 0x0C:
        ref, oid = payload
        return '{"$dbPointer":{"$ref":' + _json_str(ref) + ',"$id":{"$oid":"' + oid.hex() + '"}}}'
    if t == 0x13:
        return '{"$numberDecimal":"' + _dec128_text(payload) + '"}'
    raise BsonError(f"unknown type byte 0x{t:02x}")


def _doc_text(items: list, plain: bool) -> str:
    return "{" + ",".join([_json_str(name) + ":" + _text(t, v, plain) for name, t, v in items]) + "}"


def to_json(data: bytes, dialect: str = "strict") -> str:
    """JSON text of one BSON document in the ``strict``, ``plain`` or ``driver`` dialect."""
    if dialect == "driver":
        return _driver_doc(parse(data))
    if dialect not in ("strict", "plain"):
        raise ValueError(f"unknown dialect {dialect}")
    return _doc_text(parse(data), dialect == "plain")


# ---------------------------------------------------------------- legacy driver text
#
# The legacy document driver printed documents as spaced JSON:
# '{ "k" : v , "k2" : v2}', arrays as '[ a , b]', 64-bit integers bare,
# doubles as Java's Double.toString, datetimes as { "$date" : "ISO"} and
# binary values as <Binary Data>.


def _java_double(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    from decimal import Decimal

    d = Decimal(repr(x))
    if 1e-3 <= abs(x) < 1e7:
        text = format(d, "f")
        return text if "." in text else text + ".0"
    sign, digits, _ = d.as_tuple()
    mant = str(digits[0]) + "." + ("".join(map(str, digits[1:])).rstrip("0") or "0")
    return ("-" if sign else "") + mant + "E" + str(d.adjusted())


def _driver_str(s: str) -> str:
    out = ['"']
    for ch in s:
        if ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        elif ch == "\t":
            out.append("\\t")
        elif ch == "\b":
            out.append("\\b")
        elif ch == "\f":
            out.append("\\f")
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    out.append('"')
    return "".join(out)


def _driver_value(t: int, v) -> str:
    if t == 0x01:
        return _java_double(v)
    if t in (0x02, 0x0E):
        return _driver_str(v if t == 0x02 else v[1])
    if t == 0x03:
        return _driver_doc(v)
    if t == 0x04:
        return "[ " + " , ".join(_driver_value(ct, cv) for _, ct, cv in v) + "]"
    if t == 0x05:
        return "<Binary Data>"
    if t == 0x07:
        return '{ "$oid" : "' + v.hex() + '"}'
    if t == 0x08:
        return "true" if v else "false"
    if t == 0x09:
        iso = _iso(int(v))
        return '{ "$date" : ' + (f'"{iso}"' if iso else str(int(v))) + "}"
    if t == 0x0A:
        return "null"
    if t == 0x0B:
        return '{ "$regex" : ' + _driver_str(v[0]) + ' , "$options" : ' + _driver_str(v[1]) + "}"
    if t in (0x10, 0x12):
        return str(int(v))
    if t == 0x11:
        return '{ "$ts" : ' + str(v[0]) + ' , "$inc" : ' + str(v[1]) + "}"
    if t == 0x06:
        return '{ "$undefined" : true}'
    if t == 0xFF:
        return '{ "$minKey" : 1}'
    if t == 0x7F:
        return '{ "$maxKey" : 1}'
    if t == 0x0D:
        return '{ "$code" : ' + _driver_str(v[1]) + "}"
    if t == 0x0F:
        return '{ "$code" : ' + _driver_str(v[1][0]) + ' , "$scope" : ' + _driver_doc(v[1][1]) + "}"
    if t == 0x0C:
        return '{ "$ref" : ' + _driver_str(v[1][0]) + ' , "$id" : { "$oid" : "' + v[1][1].hex() + '"}}'
    if t == 0x13:
        return '{ "$numberDecimal" : "' + _dec128_text(v[1]) + '"}'
    raise BsonError(f"unknown type byte 0x{t:02x}")


def _driver_doc(items: list) -> str:
    return "{ " + " , ".join(_driver_str(n) + " : " + _driver_value(t, v) for n, t, v in items) + "}"


# ---------------------------------------------------------------- JSON to BSON


def _reject_constant(name: str):
    raise BsonError(f"{name} is not JSON")


class _Obj(list):
    """A JSON object as its ordered ``(name, value)`` pairs; arrays stay plain lists."""


def _loads(text: str):
    """Parse JSON text keeping field order; objects become ``_Obj``."""
    if text is None:
        raise BsonError("no value")
    try:
        return json.loads(text, object_pairs_hook=_Obj, parse_constant=_reject_constant)
    except BsonError:
        raise
    except (ValueError, RecursionError) as e:
        raise BsonError(f"not JSON: {e}") from e


def _cstr(s: str) -> bytes:
    b = _utf8(s)
    if b"\x00" in b:
        raise BsonError("a name or pattern holds a NUL character")
    return b + b"\x00"


def _utf8(s: str) -> bytes:
    try:
        return s.encode("utf-8")
    except UnicodeEncodeError as e:
        raise BsonError("text is not valid Unicode") from e


def _bstring(s: str) -> bytes:
    b = _utf8(s)
    return _I32.pack(len(b) + 1) + b + b"\x00"


def _millis_of(v) -> int:
    if isinstance(v, bool):
        raise BsonError("bad $date")
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        try:
            dt = datetime.fromisoformat(v.replace("Z", "+00:00") if v.endswith("Z") else v)
        except ValueError as e:
            raise BsonError(f"bad $date text {v!r}") from e
        if dt.tzinfo is None:
            dt = dt.replace(tzinfo=timezone.utc)
        return (dt - _EPOCH) // timedelta(milliseconds=1)
    if isinstance(v, _Obj) and len(v) == 1 and v[0][0] == "$numberLong" and isinstance(v[0][1], str):
        try:
            return int(v[0][1])
        except ValueError as e:
            raise BsonError("bad $date") from e
    raise BsonError("bad $date")


def _tagged(pairs: list):
    """``(type_code, encoded bytes)`` for a type-tag object, or None for a plain object."""
    names = [k for k, _ in pairs]
    d = dict(pairs)
    if names == ["$oid"] and isinstance(d["$oid"], str):
        try:
            raw = bytes.fromhex(d["$oid"])
        except ValueError as e:
            raise BsonError("bad $oid") from e
        if len(raw) != 12:
            raise BsonError("bad $oid")
        return 0x07, raw
    if names == ["$date"]:
        m = _millis_of(d["$date"])
        if not _INT64[0] <= m <= _INT64[1]:
            raise BsonError("$date out of range")
        return 0x09, _I64.pack(m)
    if names == ["$numberLong"] and isinstance(d["$numberLong"], str):
        try:
            n = int(d["$numberLong"])
        except ValueError as e:
            raise BsonError("bad $numberLong") from e
        if not _INT64[0] <= n <= _INT64[1]:
            raise BsonError("$numberLong out of range")
        return 0x12, _I64.pack(n)
    if names == ["$numberDouble"] and isinstance(d["$numberDouble"], str):
        text = d["$numberDouble"]
        table = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}
        try:
            x = table[text] if text in table else float(text)
        except ValueError as e:
            raise BsonError("bad $numberDouble") from e
        return 0x01, _F64.pack(x)
    if sorted(names) == ["$binary", "$type"] and isinstance(d["$binary"], str) and isinstance(d["$type"], str):
        try:
            raw = base64.b64decode(d["$binary"], validate=True)
            sub = int(d["$type"], 16)
        except ValueError as e:
            raise BsonError("bad $binary") from e
        if not 0 <= sub <= 255:
            raise BsonError("bad $binary subtype")
        return 0x05, _I32.pack(len(raw)) + bytes([sub]) + raw
    if sorted(names) == ["$options", "$regex"] and isinstance(d["$regex"], str) and isinstance(d["$options"], str):
        return 0x0B, _cstr(d["$regex"]) + _cstr(d["$options"])
    if names == ["$timestamp"] and isinstance(d["$timestamp"], _Obj):
        inner = dict(d["$timestamp"])
        return 0x11, _ts(inner.get("t"), inner.get("i"))
    if sorted(names) == ["$inc", "$ts"]:
        return 0x11, _ts(d["$ts"], d["$inc"])
    if names == ["$undefined"] and d["$undefined"] is True:
        return 0x06, b""
    if names == ["$minKey"] and d["$minKey"] == 1:
        return 0xFF, b""
    if names == ["$maxKey"] and d["$maxKey"] == 1:
        return 0x7F, b""
    if names == ["$symbol"] and isinstance(d["$symbol"], str):
        return 0x0E, _bstring(d["$symbol"])
    if names == ["$code"] and isinstance(d["$code"], str):
        return 0x0D, _bstring(d["$code"])
    return None


def _ts(secs, inc) -> bytes:
    ok = all(isinstance(x, int) and not isinstance(x, bool) and 0 <= x <= 0xFFFFFFFF for x in (secs, inc))
    if not ok:
        raise BsonError("bad timestamp")
    return struct.pack("<II", inc, secs)


def _encode_value(v, depth: int) -> tuple[int, bytes]:
    if v is None:
        return 0x0A, b""
    if isinstance(v, bool):
        return 0x08, b"\x01" if v else b"\x00"
    if isinstance(v, int):
        if _INT32[0] <= v <= _INT32[1]:
            return 0x10, _I32.pack(v)
        if _INT64[0] <= v <= _INT64[1]:
            return 0x12, _I64.pack(v)
        raise BsonError(f"integer {v} does not fit in 64 bits")
    if isinstance(v, float):
        return 0x01, _F64.pack(v)
    if isinstance(v, str):
        return 0x02, _bstring(v)
    if isinstance(v, _Obj):
        tagged = _tagged(v)
        if tagged is not None:
            return tagged
        return 0x03, _encode_doc(v, depth)
    if isinstance(v, list):
        return 0x04, _encode_doc([(str(i), x) for i, x in enumerate(v)], depth)
    raise BsonError(f"cannot encode {type(v).__name__}")


def _encode_doc(pairs: list, depth: int = 0) -> bytes:
    depth, body = _deeper(depth), bytearray()
    for name, value in pairs:
        t, raw = _encode_value(value, depth)
        body.append(t)
        body += _cstr(name)
        body += raw
    return _I32.pack(len(body) + 5) + bytes(body) + b"\x00"


def from_json(text: str) -> bytes:
    """BSON bytes of a JSON object in the strict or plain dialect."""
    value = _loads(text)
    if not isinstance(value, _Obj):
        raise BsonError("the JSON root is not an object")
    return _encode_doc(value)


def json_object_text(text: str) -> str:
    """Compact JSON text of a text that is exactly one JSON object (order kept)."""
    value = _loads(text)
    if not isinstance(value, _Obj):
        raise BsonError("the JSON root is not an object")
    text = _dump(value)
    _utf8(text)
    return text


def _dump(v, depth: int = 0) -> str:
    if isinstance(v, list):
        depth = _deeper(depth)
    if isinstance(v, _Obj):
        return "{" + ",".join(_json_str(k) + ":" + _dump(x, depth) for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_dump(x, depth) for x in v) + "]"
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            raise BsonError("not a JSON number")
        return repr(v)
    return json.dumps(v, ensure_ascii=False)


# ---------------------------------------------------------------- typed columns


def top_level_types(data: bytes) -> list[tuple[str, str]]:
    """``(field name, type name)`` of every top-level element."""
    return [(name, TYPE_NAMES[t]) for name, t, _ in parse(data)]


def top_level_values(data: bytes) -> dict[str, tuple[bytes, str]]:
    """The type byte and bytes of every top-level value, and its strict JSON; of a repeated name the last counts."""
    parse(data)
    found, at, stop = {}, 4, len(data) - 1
    while at < stop:
        kind = data[at]
        name, start = _cstring(data, at + 1, stop)
        value, at = _value(data, kind, start, stop, 1)
        found[name] = (bytes([kind]) + data[start:at], _text(kind, value, False))
    return found


def _millis_to_naive(m: int):
    try:
        return datetime(1970, 1, 1) + timedelta(milliseconds=int(m))
    except OverflowError:
        return None


def payload_columns(data: bytes) -> dict:
    """Typed top-level fields of an event document; absent or mistyped fields give None."""
    items = parse(data)
    by = {}
    for name, t, v in items:
        by.setdefault(name, (t, v))

    def get(name, *types):
        t, v = by.get(name, (None, None))
        return v if t in types else None

    oid = get("_id", 0x07)
    n = get("n", 0x10, 0x12)
    tags = get("tags", 0x04)
    meta = get("meta", 0x03)
    meta_by = {}
    for name, t, v in meta or []:
        meta_by.setdefault(name, (t, v))
    src = meta_by.get("src", (None, None))
    seq = meta_by.get("seq", (None, None))
    at = get("at", 0x09)
    return {
        "oid": oid.hex() if oid is not None else None,
        "kind": get("kind", 0x02),
        "n": int(n) if n is not None else None,
        "amount": get("amount", 0x01),
        "ok": get("ok", 0x08),
        "at": _millis_to_naive(at) if at is not None else None,
        "tags": [v if t == 0x02 else None for _, t, v in tags] if tags is not None else None,
        "meta_src": src[1] if src[0] == 0x02 else None,
        "meta_seq": seq[1] if seq[0] == 0x10 else None,
    }


def object_id(data: bytes) -> str | None:
    """Hex of the top-level ``_id`` when it is an ObjectId, else None."""
    for name, t, v in parse(data):
        if name == "_id":
            return v.hex() if t == 0x07 else None
    return None
