"""Partition-local edge contraction, used as one iteration of a distributed connected components algorithm."""

import numpy as np
import pandas as pd
import pyarrow as pa

LINKS_AT_ONCE = 1_000_000


def _contract(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node to the leader of its connected component: the node with the smallest seeded hash."""
    encoded = (
        pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    hashes = pd.util.hash_array(
        pd.util.hash_array(encoded.dictionary.to_numpy(zero_copy_only=False))
        + np.uint64(seed)
    )
    order = np.argsort(hashes)
    a, b = np.argsort(order)[encoded.indices.to_numpy()].reshape(2, -1)
    leader = np.arange(len(order))
    while (leader[a] != leader[b]).any():
        np.minimum.at(
            leader, np.maximum(leader[a], leader[b]), np.minimum(leader[a], leader[b])
        )
        while (leader[leader] != leader).any():
            leader = leader[leader]
    nodes = encoded.dictionary.take(order)
    return pa.record_batch({"node": nodes, "leader": nodes.take(leader)})


def make_link_contractor(seed: int):
    """Return a ``mapInArrow`` function that contracts ``a, b`` edges to ``node, leader`` rows in bounded chunks."""

    def contract_links(batches):
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= LINKS_AT_ONCE:
                yield _contract(pa.Table.from_batches(chunk), seed)
                chunk = []
        if chunk:
            yield _contract(pa.Table.from_batches(chunk), seed)

    return contract_links
