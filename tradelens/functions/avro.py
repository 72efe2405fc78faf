"""Bare Avro datums of the trade message schema, encoded and decoded in Arrow batches.

Schema, fields in order::

    record message {
      array<record trade {
        union { array<union { null, string }>, null } c;
        double p; string s; long t; double v;
      }> data;
      string type;
    }

A datum has no header or schema id. Spark's built-in Avro functions need a
connector that is not always installed, so the codec below runs per Arrow
batch inside ``mapInArrow``. It works by column: the decoder reads the same
field of all datums of a batch at once, the encoder joins columns of encoded
fields, and neither loops over records.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradelens.schemas import TRADE_ITEM

ARROW_TRADE = pa.struct([
    pa.field("c", pa.list_(pa.string())),
    pa.field("p", pa.float64()),
    pa.field("s", pa.string()),
    pa.field("t", pa.int64()),
    pa.field("v", pa.float64()),
])


def _binary(octets: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Values of the given sizes that lie end to end in ``octets``."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(octets)])


# ---- encoding ------------------------------------------------------------

def _join(*parts) -> pa.Array:
    """Bytes of several columns or constants, row by row; null where any part is null."""
    return pc.binary_join_element_wise(*[pa.scalar(p, pa.binary()) if isinstance(p, bytes) else p for p in parts],
                                       pa.scalar(b"", pa.binary()))


def _longs(values: pa.Array) -> pa.Array:
    """Zigzag varints."""
    n = pc.fill_null(values, 0).to_numpy(zero_copy_only=False).astype(np.int64)
    z = ((n << 1) ^ (n >> 63)).view(np.uint64)
    rest = z[:, None] >> (np.arange(10, dtype=np.uint64) * np.uint64(7))
    sizes = np.maximum((rest > 0).sum(axis=1), 1)
    more = np.arange(10) < sizes[:, None] - 1
    octets = (rest & np.uint64(0x7F)).astype(np.uint8) | (more * np.uint8(0x80))
    return pc.if_else(values.is_valid(), _binary(octets[np.arange(10) < sizes[:, None]], sizes), None)


def _doubles(values: pa.Array) -> pa.Array:
    octets = pc.fill_null(values, 0.0).to_numpy(zero_copy_only=False).astype("<f8").view(np.uint8)
    return pc.if_else(values.is_valid(), _binary(octets, np.full(len(values), 8)), None)


def _strings(values: pa.Array) -> pa.Array:
    octets = values.cast(pa.binary())
    return _join(_longs(pc.binary_length(octets)), octets)


def _arrays(lists: pa.ListArray, items: pa.Array) -> pa.Array:
    """Avro arrays of ``lists``, whose encoded items are ``items``; a null list is an empty array."""
    counts = pc.fill_null(pc.list_value_length(lists), 0)
    offsets = pa.array(np.append(0, np.cumsum(counts.to_numpy())), pa.int32())
    block = _join(_longs(counts), pc.binary_join(pa.ListArray.from_arrays(offsets, items), b""), b"\0")
    return pc.if_else(pc.greater(counts, 0), block, b"\0")


def encode_messages(data: pa.ListArray, types: pa.Array) -> pa.Array:
    """Bare datums of messages; null where the type, or any field of a trade but ``c``, is null."""
    c, p, s, t, v = data.flatten().flatten()
    conditions = _arrays(c, pc.fill_null(_join(b"\2", _strings(c.flatten())), b"\0"))
    branch = pc.if_else(c.is_valid(), _join(b"\0", conditions), b"\2")
    trades = _join(branch, _doubles(p), _strings(s), _longs(t), _doubles(v))
    return _join(_arrays(data, trades), _strings(types))


# ---- decoding ------------------------------------------------------------

class _Datums:
    """Many datums in one buffer, each with its own read position.

    Every method reads the next value of the datums ``rows``. A datum that is
    damaged at that point is marked in ``ok`` and stays where it is.
    """

    def __init__(self, payloads: pa.Array):
        octets = pc.fill_null(payloads, b"")
        sizes = pc.binary_length(octets).to_numpy().astype(np.int64)
        _, offsets, values = octets.buffers()
        first = np.frombuffer(offsets, np.int32)[octets.offset] if len(octets) else 0
        flat = np.frombuffer(values or b"", np.uint8)[first:first + sizes.sum()]
        self.octets = np.append(flat, np.zeros(10, np.uint8))  # a read may start at the last datum's end
        self.end = np.cumsum(sizes)
        self.at = self.end - sizes
        self.ok = payloads.is_valid().to_numpy(zero_copy_only=False).copy()

    def longs(self, rows: np.ndarray) -> np.ndarray:
        at, z = self.at[rows], np.zeros(len(rows), np.uint64)
        unread = np.arange(len(rows))
        for shift in range(0, 70, 7):
            octet = self.octets[at[unread]]
            z[unread] |= (octet & 0x7F).astype(np.uint64) << np.uint64(shift)
            at[unread] += 1
            if shift == 63:  # only the lowest bit of a tenth byte fits
                at[unread[octet > 1]] = np.iinfo(np.int64).max
            unread = unread[octet > 0x7F]
            if not len(unread):
                break
        good = at <= self.end[rows]
        self.ok[rows[~good]] = False
        self.at[rows[good]] = at[good]
        return np.where(good, (z >> np.uint64(1)).astype(np.int64) ^ -(z & np.uint64(1)).astype(np.int64), 0)

    def skip(self, rows: np.ndarray, sizes) -> tuple[np.ndarray, np.ndarray]:
        """Pass over ``sizes`` bytes; returns where they begin and how many there are."""
        at = self.at[rows]
        good = (sizes >= 0) & (sizes <= self.end[rows] - at)
        self.ok[rows[~good]] = False
        sizes = np.where(good, sizes, 0)
        self.at[rows] += sizes
        return at, sizes

    def doubles(self, rows: np.ndarray) -> np.ndarray:
        at, _ = self.skip(rows, np.full(len(rows), 8))
        return self.octets[at[:, None] + np.arange(8)].view("<f8").ravel()

    def arrays(self, rows: np.ndarray, read_items) -> None:
        """Call ``read_items`` with the datums that have a next item, until all arrays have ended."""
        left = np.zeros(len(rows), np.int64)
        while len(rows):
            fresh = np.flatnonzero(left == 0)
            counts = self.longs(rows[fresh])
            self.longs(rows[fresh[counts < 0]])  # a negative count is followed by the block's size in bytes
            left[fresh] = np.abs(counts)
            inside = self.ok[rows] & (left != 0)
            rows, left = rows[inside], left[inside] - 1
            read_items(rows)
            rows, left = rows[self.ok[rows]], left[self.ok[rows]]

    def texts(self, owners: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """The bytes at ``at`` as binary values; marks the datums ``owners`` of those that are not UTF-8."""
        ends = np.cumsum(sizes)
        values = _binary(self.octets[np.repeat(at - ends + sizes, sizes) + np.arange(sizes.sum())], sizes)
        self.ok[owners[_not_utf8(values)]] = False
        return values


def _not_utf8(values: pa.Array) -> np.ndarray:
    """Positions of values that are not UTF-8, found by halving."""
    try:
        values.cast(pa.string())
        return np.zeros(0, np.int64)
    except pa.ArrowInvalid:
        half = len(values) // 2
        if not half:
            return np.zeros(1, np.int64)
        return np.append(_not_utf8(values[:half]), half + _not_utf8(values[half:]))


class _Rows:
    """Columns that grow by a piece at each step."""

    def __init__(self, *kinds):
        self.pieces = [[np.zeros(0, kind)] for kind in kinds]
        self.count = 0

    def add(self, *columns) -> None:
        for pieces, column in zip(self.pieces, columns):
            pieces.append(column)
        self.count += len(columns[0])

    def columns(self) -> list[np.ndarray]:
        return [np.concatenate(pieces) for pieces in self.pieces]


def decode_messages(payloads: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(types, data, decoded) of bare datums.

    A datum that is null, cut short, damaged or followed by more bytes has null type and data.
    """
    datums = _Datums(payloads)
    trades = _Rows("i8", bool, "f8", "i8", "i8", "i8", "f8")  # datum, has c, p, where s begins, its size, t, v
    items = _Rows("i8", "i8", bool, "i8", "i8")  # trade, datum, is text, where it begins, its size

    def branches(rows):
        branch = datums.longs(rows)
        datums.ok[rows[(branch != 0) & (branch != 1)]] = False
        return branch

    def read_trades(rows):
        number = np.zeros(len(datums.at), np.int64)
        number[rows] = trades.count + np.arange(len(rows))

        def read_conditions(inner):
            is_text = branches(inner) == 1
            at, sizes = np.zeros((2, len(inner)), np.int64)
            at[is_text], sizes[is_text] = datums.skip(inner[is_text], datums.longs(inner[is_text]))
            items.add(number[inner], inner, is_text, at, sizes)

        has_c = branches(rows) == 0
        datums.arrays(rows[has_c & datums.ok[rows]], read_conditions)
        p = datums.doubles(rows)
        at, sizes = datums.skip(rows, datums.longs(rows))
        trades.add(rows, has_c, p, at, sizes, datums.longs(rows), datums.doubles(rows))

    datums.arrays(np.flatnonzero(datums.ok), read_trades)
    everyone = np.arange(len(payloads))
    sizes = np.zeros(len(payloads), np.int64)
    rest = np.flatnonzero(datums.ok)
    sizes[rest] = datums.longs(rest)
    types = datums.texts(everyone, *datums.skip(everyone, sizes))
    datums.ok &= datums.at == datums.end

    owner, has_c, p, at, sizes, t, v = trades.columns()
    s = datums.texts(owner, at, sizes)
    trade, item_owner, is_text, at, sizes = items.columns()
    conditions = datums.texts(item_owner, at, sizes)

    # Trades were read one of each datum at a time; put those of a datum together, and so their conditions.
    order = np.argsort(owner, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    order = order[datums.ok[owner[order]]]
    item_order = np.argsort(place[trade], kind="stable")
    item_order = item_order[datums.ok[item_owner[item_order]]]
    conditions = pc.if_else(pa.array(is_text[item_order]), conditions.take(pa.array(item_order)).cast(pa.string()), None)
    c = _lists(np.bincount(trade[item_order], minlength=len(owner))[order], conditions, ~has_c[order])
    columns = [c, pa.array(p[order]), s.take(pa.array(order)).cast(pa.string()), pa.array(t[order]), pa.array(v[order])]
    data = _lists(np.bincount(owner[order], minlength=len(payloads)),
                  pa.StructArray.from_arrays(columns, fields=list(ARROW_TRADE)), ~datums.ok)
    decoded = pa.array(datums.ok)
    return pc.if_else(decoded, types, None).cast(pa.string()), data, decoded


def _lists(counts: np.ndarray, values: pa.Array, is_null: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values,
                                    mask=pa.array(is_null))


DECODED_FIELDS = [
    T.StructField("message_type", T.StringType(), True),
    T.StructField("data", T.ArrayType(TRADE_ITEM, True), True),
]


def decode_column(df: DataFrame, payload: str = "payload", keep=("log_offset",)) -> DataFrame:
    """Decode ``payload`` into message_type and data; both null when the datum is damaged.

    ``keep`` columns pass through unchanged; a boolean ``decoded`` says which
    rows decoded.
    """
    keep = list(keep)
    in_schema = df.select(*keep, payload).schema
    out_schema = T.StructType([*in_schema.fields[:len(keep)], *DECODED_FIELDS,
                               T.StructField("decoded", T.BooleanType(), False)])
    arrow_out = pa.schema([
        *[pa.field(f.name, _arrow_type(f.dataType)) for f in in_schema.fields[:len(keep)]],
        pa.field("message_type", pa.string()),
        pa.field("data", pa.list_(ARROW_TRADE)),
        pa.field("decoded", pa.bool_()),
    ])

    def run(batches):
        for batch in batches:
            cols = [*[batch.column(k) for k in keep], *decode_messages(batch.column(payload))]
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_out)

    return df.select(*keep, payload).mapInArrow(run, out_schema)


def encode_column(df: DataFrame, keep: list[str], data: str = "data", msg_type: str = "type",
                  out: str = "value") -> DataFrame:
    """Encode (data, type) columns into a bare Avro ``value``; ``keep`` columns pass through."""
    in_schema = df.select(*keep).schema
    out_schema = T.StructType([*in_schema.fields, T.StructField(out, T.BinaryType(), True)])
    arrow_out = pa.schema([*[pa.field(f.name, _arrow_type(f.dataType)) for f in in_schema.fields],
                           pa.field(out, pa.binary())])

    def run(batches):
        for batch in batches:
            cols = [*[batch.column(k) for k in keep], encode_messages(batch.column(data), batch.column(msg_type))]
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_out)

    return df.select(*keep, data, msg_type).mapInArrow(run, out_schema)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    simple = {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
        T.DoubleType: pa.float64(), T.BinaryType: pa.binary(), T.BooleanType: pa.bool_(),
        T.TimestampType: pa.timestamp("us", tz="UTC"), T.DateType: pa.date32(),
    }
    for k, v in simple.items():
        if isinstance(dt, k):
            return v
    raise TypeError(f"unsupported pass-through type {dt}")
