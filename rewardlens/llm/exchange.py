"""Shuffle many small records between numbered partitions, packed into few rows.

Each sender packs its records into one row, a *packet*, per receiver. The numbers of senders and
receivers both grow with the corpus, so packets would eventually hold one record each. When either
exceeds ``fan_out``, records are routed in multiple hops: a packet covers a range of receivers, and
a relay repacks the packets from a range of senders. No partition reads or writes more than
``fan_out`` rows, and each record stores only the part of its addresses not implied by its packet.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from rewardlens.llm.arrays import binary, flatten_column, run_length_encode

# Two hops can connect 67 million partitions, at a cost of two extra bytes per record.
FAN_OUT = 8_192

Records = dict[str, np.ndarray]


class Exchange:
    """Routes records with the given ``fields`` from senders to receivers, both numbered from 0."""

    def __init__(
        self,
        num_senders: int,
        num_receivers: int,
        fields: Mapping[str, DTypeLike],
        fan_out: int = FAN_OUT,
    ):
        if fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        max_partitions = max(num_senders, num_receivers)
        self.hops = 1
        self._fields = dict(fields)
        while fan_out**self.hops < max_partitions:
            self.hops += 1
        self._base = min(math.floor(max_partitions ** (1 / self.hops)) + 1, fan_out)
        self._route_type = np.min_scalar_type(self._base ** (self.hops - 1))
        payload_schema = ", ".join(f"{name} binary" for name in ("route", *fields))
        self.schema = f"origin int, target int, {payload_schema}"

    def post(
        self, sender: int, receivers: np.ndarray, **records: np.ndarray
    ) -> pa.Table:
        """Pack records into packets for the given receivers. Call this in the sender's task."""
        return self._pack(
            0, np.full(len(receivers), sender), receivers.astype(np.int64), records
        )

    def deliver(self, packets_df: DataFrame) -> DataFrame:
        """Route packets through the remaining hops, so that ``target`` is the final receiver."""
        for hop in range(1, self.hops):
            packets_df = self._relay(hop, packets_df)
        return packets_df

    def open(self, packets: pa.Table) -> tuple[np.ndarray, Records]:
        """Unpack ascending sender ids and their records, in send order, in the receiver's task."""
        senders, _, records = self._unpack(self.hops - 1, packets)
        return senders, records

    def _relay(self, hop: int, packets_df: DataFrame) -> DataFrame:
        def repack(packets: pa.Table) -> pa.Table:
            return self._pack(hop, *self._unpack(hop - 1, packets))

        relay_df = packets_df.withColumn("relay", floor(col("origin") / self._base))
        return relay_df.groupBy("relay", "target").applyInArrow(repack, self.schema)

    def _spans(self, hop: int) -> tuple[int, int]:
        """Return the numbers of senders and receivers that share one packet on this hop."""
        return self._base**hop, self._base ** (self.hops - 1 - hop)

    def _pack(
        self, hop: int, senders: np.ndarray, receivers: np.ndarray, records: Records
    ) -> pa.Table:
        sender_span, receiver_span = self._spans(hop)
        targets = receivers // receiver_span
        order = np.argsort(targets, kind="stable")
        unique_targets, offsets = run_length_encode(targets[order])
        columns = {
            "origin": (senders[order[offsets[:-1]]] // sender_span).astype(np.int32),
            "target": unique_targets.astype(np.int32),
            "route": pa.nulls(len(unique_targets), pa.binary()),
        }
        if self.hops > 1:
            route = receivers % receiver_span * sender_span + senders % sender_span
            columns["route"] = binary(route.astype(self._route_type)[order], offsets)
        for name, dtype in self._fields.items():
            columns[name] = binary(
                records[name].astype(dtype, copy=False)[order], offsets
            )
        return pa.table(columns)

    def _unpack(
        self, hop: int, packets: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, Records]:
        packets, records, (sender_span, receiver_span) = (
            packets.sort_by("origin"),
            {},
            self._spans(hop),
        )
        for name, dtype in self._fields.items():
            records[name], offsets = flatten_column(packets[name], dtype)
        senders = np.repeat(
            packets["origin"].to_numpy() * sender_span, np.diff(offsets)
        )
        receivers = np.repeat(
            packets["target"].to_numpy() * receiver_span, np.diff(offsets)
        )
        if self.hops > 1:
            route = flatten_column(packets["route"], self._route_type)[0].astype(
                np.int64
            )
            senders = senders + route % sender_span
            receivers = receivers + route // sender_span
        return senders, receivers, records
