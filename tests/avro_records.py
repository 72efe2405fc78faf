"""The trade message codec written out record by record, to compare the column-wise codec with."""

import struct

_DOUBLE = struct.Struct("<d")


class AvroError(ValueError):
    """The bytes are not one complete datum of the message schema."""


def _zigzag(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while z > 0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def _string(s: str) -> bytes:
    b = s.encode("utf-8")
    return _zigzag(len(b)) + b


def encode_message(data, msg_type: str) -> bytes:
    """One message as a bare Avro datum: data items c, p, s, t, v, then the type."""
    out = bytearray()
    items = data or []
    if items:
        out += _zigzag(len(items))
        for tr in items:
            c = tr["c"]
            if c is None:
                out += b"\x02"
            else:
                out += b"\x00"
                if c:
                    out += _zigzag(len(c))
                    for item in c:
                        out += b"\x00" if item is None else b"\x02" + _string(item)
                out += b"\x00"
            out += _DOUBLE.pack(tr["p"])
            out += _string(tr["s"])
            out += _zigzag(int(tr["t"]))
            out += _DOUBLE.pack(tr["v"])
    out += b"\x00"
    out += _string(msg_type)
    return bytes(out)


class _Reader:
    __slots__ = ("b", "i")

    def __init__(self, b: bytes):
        self.b = b
        self.i = 0

    def long(self) -> int:
        shift = 0
        z = 0
        while True:
            if self.i >= len(self.b):
                raise AvroError("truncated varint")
            byte = self.b[self.i]
            self.i += 1
            z |= (byte & 0x7F) << shift
            if not byte & 0x80:
                break
            shift += 7
            if shift > 63:
                raise AvroError("varint too long")
        if z >= 1 << 64:
            raise AvroError("varint above 64 bits")
        return (z >> 1) ^ -(z & 1)

    def take(self, n: int) -> bytes:
        if n < 0 or self.i + n > len(self.b):
            raise AvroError("truncated bytes")
        out = self.b[self.i:self.i + n]
        self.i += n
        return out

    def string(self) -> str:
        try:
            return self.take(self.long()).decode("utf-8")
        except UnicodeDecodeError as e:
            raise AvroError("invalid utf-8") from e

    def double(self) -> float:
        return _DOUBLE.unpack(self.take(8))[0]

    def blocks(self):
        """Yield once per array item, following Avro's block encoding."""
        while True:
            n = self.long()
            if n == 0:
                return
            if n < 0:
                n = -n
                self.long()
            for _ in range(n):
                yield


def decode_message(b: bytes):
    """(data, type) of a bare datum; AvroError when it is cut short, bad, or has bytes left."""
    r = _Reader(bytes(b))
    data = []
    for _ in r.blocks():
        branch = r.long()
        if branch == 0:
            c = []
            for _ in r.blocks():
                ib = r.long()
                if ib == 0:
                    c.append(None)
                elif ib == 1:
                    c.append(r.string())
                else:
                    raise AvroError("bad item branch")
        elif branch == 1:
            c = None
        else:
            raise AvroError("bad union branch")
        p = r.double()
        s = r.string()
        t = r.long()
        v = r.double()
        data.append({"c": c, "p": p, "s": s, "t": t, "v": v})
    msg_type = r.string()
    if r.i != len(r.b):
        raise AvroError("bytes left over")
    return data, msg_type
