"""Shuffle large numbers of small integer records between numbered groups in a compressed columnar format.

One Spark row per word would be several times the size of the corpus, so all records from one group to one address are
batched into a single row, a *packet*. With millions of groups, an all-to-all exchange would degrade to one record per
packet. In that case records are repacked at an intermediate hop, which adds a shuffle but limits each group's fan-out
to a few thousand addresses.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonelevy.llm.frames import Columns, arrow_schema, record_batch
from zonelevy.llm.ragged import offsets_from_lengths

PACKET_SCHEMA = (
    "address int, size int, firsts array<long>, widths array<int>, planes binary"
)
MOST_ADDRESSES = 8192
# The receiver, sender and first payload columns are mostly ascending, so they are delta-encoded.
_ASCENDING = 3


def _pack(addresses: np.ndarray, columns: Sequence[np.ndarray]) -> Columns:
    """Build one compressed packet per address, splitting values into byte planes and dropping all-zero high bytes."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(addresses[order], prepend=-1))
    sizes = np.diff(starts, append=len(order))
    first_values = np.zeros((len(starts), len(columns)), np.int64)
    planes = []
    for col_idx, column in enumerate(columns):
        if not len(column) or column.min() == column.max():
            first_values[:, col_idx] = column[:1].astype(np.int64)
            planes.append(np.empty((0, len(order)), np.uint8))
            continue
        values = column[order].astype(np.int64, copy=False)
        if col_idx < _ASCENDING:
            first_values[:, col_idx], deltas = values[starts], np.diff(
                values, prepend=0
            )
            deltas[starts] = 0
            values = deltas << 1 ^ deltas >> 63
        width = math.ceil(int(values.view(np.uint64).max()).bit_length() / 8)
        planes.append(
            np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
        )
    stacked = np.concatenate(planes)
    codec = pa.Codec("zstd")
    return {
        "address": addresses[order[starts]],
        "size": sizes,
        "firsts": first_values.tolist(),
        "widths": [list(map(len, planes))] * len(starts),
        "planes": [
            codec.compress(stacked[:, pos : pos + n].tobytes(), asbytes=True)
            for pos, n in zip(starts, sizes)
        ],
    }


def _unpack(packets: pa.Table) -> list[np.ndarray]:
    sizes = packets["size"].to_numpy()
    codec = pa.Codec("zstd")
    first_values, widths = (
        np.array(packets[name].to_pylist()) for name in ("firsts", "widths")
    )
    bounds = offsets_from_lengths(sizes)
    plane_offsets = offsets_from_lengths(widths.max(axis=0))
    stacked = np.zeros((plane_offsets[-1], bounds[-1]), np.uint8)
    for data, packet_widths, pos, n in zip(
        packets["planes"].to_pylist(), widths.tolist(), bounds, sizes.tolist()
    ):
        rows = [
            offset + plane
            for offset, width in zip(plane_offsets, packet_widths)
            for plane in range(width)
        ]
        stacked[rows, pos : pos + n] = np.frombuffer(
            codec.decompress(data, len(rows) * n), np.uint8
        ).reshape(-1, n)

    columns = []
    for col_idx, planes in enumerate(np.split(stacked, plane_offsets[1:-1])):
        values = np.zeros(bounds[-1], np.int64)
        base_values = first_values[:, col_idx]
        for byte_idx, plane in enumerate(planes):
            values.view(np.uint8)[byte_idx::8] = plane
        if col_idx < _ASCENDING and len(planes):
            values = np.cumsum(values >> 1 ^ -(values & 1))
            base_values = base_values - values[bounds[:-1]]
        columns.append(
            values + np.repeat(base_values, sizes) if base_values.any() else values
        )
    return columns


def decode_packets(packets: pa.Table, n_columns: int) -> list[np.ndarray]:
    """Decode packets into a sender column followed by the payload columns."""
    return (
        _unpack(packets)[1:]
        if len(packets)
        else list(np.zeros((1 + n_columns, 0), np.int64))
    )


def apply_per_address(
    packets: DataFrame, func: Callable[[int, pa.Table], Columns]
) -> DataFrame:
    """Group packets by address, apply ``func`` to each group and return the packets it produces."""
    schema = arrow_schema(PACKET_SCHEMA)

    def process_group(key, group):
        return pa.Table.from_batches(
            [record_batch(func(key[0].as_py(), group), schema)]
        )

    return packets.groupBy("address").applyInArrow(process_group, PACKET_SCHEMA)


class ShuffleRouter:
    """Route packets between ``n_groups`` groups. Each hop replaces one digit of the sender's id with the receiver's."""

    def __init__(self, n_groups: int):
        n_hops = max(1, math.ceil(math.log(n_groups, MOST_ADDRESSES)))
        radix = math.ceil(n_groups ** (1 / n_hops))
        self._units = [radix**digit for digit in reversed(range(n_hops))]

    def send(self, sender: int, receivers: np.ndarray, *columns: np.ndarray) -> Columns:
        """Pack records into packets for the first hop. The first payload column must be non-negative."""
        return self._leg(
            0, receivers, np.broadcast_to(sender, len(receivers)), *columns
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Forward packets through any remaining hops until each is addressed to its final receiver."""

        def make_forwarder(hop: int) -> Callable[[int, pa.Table], Columns]:
            def forward(address: int, received: pa.Table) -> Columns:
                receiver_offsets, *other_columns = _unpack(received)
                return self._leg(hop, address + receiver_offsets, *other_columns)

            return forward

        for hop in range(1, len(self._units)):
            packets = apply_per_address(packets, make_forwarder(hop))
        return packets

    def _leg(
        self, hop: int, receivers: np.ndarray, senders: np.ndarray, *columns: np.ndarray
    ) -> Columns:
        stride = self._units[hop]
        receiver_offsets = (
            receivers % stride - senders % stride
            if stride > 1
            else np.broadcast_to(0, len(receivers))
        )
        return _pack(
            receivers - receiver_offsets, [receiver_offsets, senders, *columns]
        )
