from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from zonelevy.llm.frames import record_batch
from zonelevy.llm.packets import ShuffleRouter, decode_packets

PACKET_SCHEMA = pa.schema(
    {
        "address": pa.int32(),
        "size": pa.int32(),
        "firsts": pa.list_(pa.int64()),
        "widths": pa.list_(pa.int32()),
        "planes": pa.binary(),
    }
)
RECORDS = st.lists(
    st.tuples(
        st.integers(0, 2), st.integers(0, 2**60), st.integers(-(2**63), 2**63 - 1)
    )
)


@given(st.lists(RECORDS, min_size=1, max_size=3))
def test_packet_round_trip_preserves_records_and_sender(records_by_sender):
    encoded = (
        ShuffleRouter(3).send(sender, *np.array(records, np.int64).reshape(-1, 3).T)
        for sender, records in enumerate(records_by_sender)
    )
    packets = pa.Table.from_batches(
        [record_batch(columns, PACKET_SCHEMA) for columns in encoded]
    )
    received = Counter()
    for receiver in range(3):
        receiver_packets = packets.filter(packets["address"].to_numpy() == receiver)
        received.update(
            (sender, receiver, *values)
            for sender, *values in zip(*decode_packets(receiver_packets, 2))
        )
    assert received == Counter(
        (sender, *record)
        for sender, records in enumerate(records_by_sender)
        for record in records
    )
