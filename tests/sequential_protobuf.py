"""A proto3 decoder that reads one message after the other, to hold the column-wise one against."""

from __future__ import annotations

from eventide.functions.protobuf import _WIRE_TYPES


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise ValueError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result & 0xFFFFFFFFFFFFFFFF, pos
        shift += 7


def _signed(value: int, bits: int) -> int:
    value &= (1 << bits) - 1
    return value - (1 << bits) if value >> (bits - 1) else value


def decode_one(buf: bytes | None, message) -> dict | None:
    """Decode one message; None for null or invalid bytes."""
    if buf is None:
        return None
    by_number = {num: (name, kind) for num, name, kind in message}
    out = {name: ("" if kind == "string" else False if kind == "bool" else 0)
           for _, name, kind in message}
    pos = 0
    try:
        while pos < len(buf):
            key, pos = _read_varint(buf, pos)
            number, wire = key >> 3, key & 7
            if number == 0:
                return None
            if wire == 0:
                raw, pos = _read_varint(buf, pos)
            elif wire == 1:
                if pos + 8 > len(buf):
                    return None
                raw, pos = buf[pos:pos + 8], pos + 8
            elif wire == 2:
                size, pos = _read_varint(buf, pos)
                if pos + size > len(buf):
                    return None
                raw, pos = buf[pos:pos + size], pos + size
            elif wire == 5:
                if pos + 4 > len(buf):
                    return None
                raw, pos = buf[pos:pos + 4], pos + 4
            else:
                return None
            field = by_number.get(number)
            if field is None or wire != _WIRE_TYPES[field[1]]:
                continue
            name, kind = field
            if kind == "string":
                out[name] = bytes(raw).decode("utf-8")
            elif kind == "int32":
                out[name] = _signed(raw, 32)
            elif kind == "int64":
                out[name] = _signed(raw, 64)
            else:
                out[name] = raw != 0
    except (ValueError, UnicodeDecodeError):
        return None
    return out
