"""Store token ids as ORC files, for trainers that stream a corpus in order or look up single documents.

    <path>/tokens/   doc_id, part, offset, n_tokens, ids: sorted by ascending doc_id across all files
    <path>/parts/    part, base: each partition's global token offset. Written last as the completion marker.

ORC stores the ids with integer run-length encoding, in stripes that are read in parallel. Stripes and their indexed
row groups carry min/max statistics and a Bloom filter for ``doc_id``, so predicate pushdown on ``doc_id`` skips
non-matching row groups without decoding any tokens.
"""

import json
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from zonelevy.llm.bpe import PreTokenizer
from zonelevy.llm.frames import map_texts, require_integer_ids, valid_text
from zonelevy.llm.memo import cache_per_worker
from zonelevy.llm.plain_words import has_plain_words, plain_word_encoder
from zonelevy.llm.ragged import Ragged

_TOKENS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_PARTS_SCHEMA = "part int, base long"
MAX_BROADCAST_PARTS = 4_000_000


def library_encoder(definition: str):
    """Return a function that encodes a batch of texts with the ``tokenizers`` library. Supports any model type."""
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    pre_tokenizer = PreTokenizer(config)

    def encode_pieces(pieces: Ragged) -> Ragged:
        texts = pieces.to_strings().to_numpy(zero_copy_only=False)
        return Ragged.of_lists(
            [tokenizer.encode(text, add_special_tokens=False).ids for text in texts],
            np.int32,
        )

    if pre_tokenizer.ignores_spaces and has_plain_words(config):
        return plain_word_encoder(tokenizer, encode_pieces)
    return pre_tokenizer.text_encoder(encode_pieces)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: dict,
    end_id: int,
    stripe_bytes: int = 2**25,
    rows_per_index_entry: int = 1000,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new directory, sorted by ``doc_id``.

    A null or empty text produces only ``end_id``, and long texts are never split across rows. Null ids sort first,
    ties on ``doc_id`` are broken by a hash of the text, and duplicate rows are all written. Other columns are dropped.
    Empty input produces a corpus that reads back empty.
    """
    require_integer_ids(docs)
    encode = cache_per_worker(
        docs.sparkSession, partial(library_encoder, json.dumps(tokenizer))
    )
    # Each task gets its own copy of this closure, so `tokens_written` is a per-partition counter.
    tokens_written = 0

    def encode_batch(batch: pa.RecordBatch) -> dict:
        nonlocal tokens_written
        ids = encode(batch["text"]).padded(end_id, 0, 1)
        offsets = tokens_written + ids.bounds[:-1]
        tokens_written += len(ids.values)
        token_columns = {
            "offset": offsets,
            "n_tokens": ids.lengths,
            "ids": ids.to_lists(),
        }
        return {"doc_id": batch["doc_id"], "part": batch["part"]} | token_columns

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    texts = sorted_docs.select(
        "doc_id", valid_text(), spark_partition_id().alias("part")
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 100,
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_texts(texts, encode_batch, _TOKENS_SCHEMA).write.options(**orc_options).orc(
        f"{path}/tokens"
    )

    tokens = docs.sparkSession.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    partition_counts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    base_offset = F.sum("n").over(Window.orderBy("part")) - col("n")
    partition_counts.select("part", base_offset.alias("base")).write.orc(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to ORC statistics and Bloom filters. Raises if the corpus is partially written.
    """
    parts = spark.read.schema(_PARTS_SCHEMA).orc(f"{path}/parts")
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    n_parts = parts.count()
    if not n_parts and not tokens.isEmpty():
        raise FileNotFoundError(f"The token files in {path} were not finished.")
    joined = tokens.join(
        broadcast(parts) if n_parts <= MAX_BROADCAST_PARTS else parts, "part"
    )
    return joined.selectExpr("doc_id", "base + offset AS start", "n_tokens", "ids")
