"""Batch small NumPy records for shuffling, with one compressed message row per sender and receiver pair."""

import math
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tidemark.llm.buffers import lengths_to_offsets, run_offsets

MESSAGE_SCHEMA = "receiver bigint, kind string, n_records bigint, records binary"
COMPRESSION_LEVEL = 3


class RecordCodec(NamedTuple):
    """Serializer for a named record type with numeric fields and an optional trailing ``text`` field.

    Messages of different kinds can share a shuffle. Numeric fields are byte-transposed across records so that
    low-entropy bytes compress well.
    """

    name: str
    dtype: np.dtype

    @property
    def _number_bytes(self) -> int:
        return (
            self.dtype.fields["text"][1]
            if "text" in self.dtype.names
            else self.dtype.itemsize
        )

    def records(self, **fields: np.ndarray | int) -> np.ndarray:
        records = np.zeros(len(next(iter(fields.values()))), self.dtype)
        for name, values in fields.items():
            records[name] = values
        return records

    def send(self, records: np.ndarray, receivers: np.ndarray) -> pa.Table:
        order = pc.array_sort_indices(pa.array(receivers)).to_numpy()
        offsets = run_offsets(receivers[order])
        rows = (
            records.view(np.uint8).reshape(-1, self.dtype.itemsize).take(order, axis=0)
        )
        numeric, text = np.hsplit(rows, [self._number_bytes])
        payloads = (
            numeric[start:end].T.tobytes() + text[start:end].tobytes()
            for start, end in pairwise(offsets)
        )
        zstd = pa.Codec("zstd", compression_level=COMPRESSION_LEVEL)
        return pa.table(
            {
                "receiver": receivers[order[offsets[:-1]]].astype(np.int64),
                "kind": pa.repeat(self.name, len(offsets) - 1),
                "n_records": np.diff(offsets),
                "records": pa.array(
                    [zstd.compress(payload, asbytes=True) for payload in payloads],
                    pa.binary(),
                ),
            }
        )

    def receive(self, messages: pa.Table) -> np.ndarray:
        messages = messages.filter(pc.equal(messages["kind"], self.name))
        offsets = lengths_to_offsets(messages["n_records"].to_numpy()).tolist()
        rows = np.empty((offsets[-1], self.dtype.itemsize), np.uint8)
        zstd = pa.Codec("zstd")
        for (start, end), compressed in zip(pairwise(offsets), messages["records"]):
            numeric = rows[start:end, : self._number_bytes].T
            text = rows[start:end, self._number_bytes :]
            payload = np.frombuffer(
                zstd.decompress(compressed.as_buffer(), numeric.size + text.size),
                np.uint8,
            )
            numeric[:] = payload[: numeric.size].reshape(numeric.shape)
            text[:] = payload[numeric.size :].reshape(text.shape)
        return rows.view(self.dtype).ravel()

    def others(self, messages: pa.Table) -> pa.Table:
        """Return the messages of all other kinds, so they can be forwarded without decoding."""
        return messages.filter(pc.not_equal(messages["kind"], self.name))


class MessageRouter:
    """Routes records of the given types between n addresses.

    With a very large fan-out, each message would hold only one record. Above ``max_fan_out`` addresses, messages are
    therefore relayed through hubs, each serving √n senders and √n receivers. This costs one extra shuffle.
    """

    def __init__(
        self, codecs: Iterable[RecordCodec], n_addresses: int, max_fan_out: int
    ):
        self._side = math.isqrt(n_addresses) + 1 if n_addresses > max_fan_out else None
        self._in_transit = {
            codec: RecordCodec(
                f"{codec.name} in transit",
                np.dtype([("receiver", "u4"), *codec.dtype.descr]),
            )
            for codec in codecs
        }

    def send(
        self,
        codec: RecordCodec,
        records: np.ndarray,
        sender: int,
        receivers: np.ndarray,
    ) -> pa.Table:
        if not self._side:
            return codec.send(records, receivers)
        relay_codec = self._in_transit[codec]
        hubs = sender // self._side * self._side + receivers // self._side
        return relay_codec.send(
            relay_codec.records(receiver=receivers, **_fields(records, codec)), hubs
        )

    def delivered(self, messages_df: DataFrame) -> GroupedData:
        """Group messages by their final receiver, first relaying them through hubs if needed."""
        if self._side:
            messages_df = messages_df.groupBy("receiver").applyInArrow(
                lambda messages: self._relay(messages), MESSAGE_SCHEMA
            )
        return messages_df.groupBy("receiver")

    def _relay(self, messages: pa.Table) -> pa.Table:
        for codec, relay_codec in self._in_transit.items():
            records = relay_codec.receive(messages)
            forwarded = codec.send(
                codec.records(**_fields(records, codec)), records["receiver"]
            )
            messages = concat_messages([relay_codec.others(messages), forwarded])
        return messages


def _fields(records: np.ndarray, codec: RecordCodec) -> dict[str, np.ndarray]:
    return {name: records[name] for name in codec.dtype.names}


def get_receiver_id(messages: pa.Table) -> int:
    return messages["receiver"][0].as_py()


def concat_messages(tables: Iterable[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).combine_chunks()
