"""Sequence packing by power-of-two decomposition.

A document of 5,000 tokens is split into pieces of 4,096, 512, 256, 128 and 8. Each piece is a
separate training sequence, and sequences are bucketed by length for batch sampling. This needs no
padding or shuffle, drops no tokens, and never lets a sequence cross a document boundary.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from tokenizers import Tokenizer

from barmill.llm import tasks
from barmill.llm.frames import doc_id

TOKEN_ID_BYTES = 4

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, doc_tokens long, ids binary"
)
_ROW_OVERHEAD_BYTES = 200
_TOKENIZER_PROBE_TEXT = b" It's  one,\tTwo\n\n3 4\r\n\x0b\x0cFIVE. sixtieths . "


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize ``docs`` into one row per sequence, whose power-of-two ``length`` is its bucket key.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields one sequence
    of length 1. The columns are ``sequence_id``, ``doc_id``, ``piece`` and ``start`` (the index and
    token offset within the document), ``length``, ``doc_tokens``, and ``ids`` as little-endian
    uint32 values. Every input row is packed, including those with a null or duplicate id, and the
    pieces of one row have consecutive sequence ids. Sequence ids are unique but may have gaps.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(definition)
    split_fn = functools.partial(
        _tokenize_and_split,
        vocabulary=tokenizer_broadcast,
        end_id=end_id,
        max_length=max_length,
    )
    pieces = tasks.map_batches(
        docs.select(doc_id(), tasks.encode_utf8()), split_fn, _PIECE_SCHEMA
    )
    return pieces.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_buckets(sequences: DataFrame, output_path: str) -> DataFrame:
    """Write Parquet partitioned by ``length`` to a new ``output_path``, and read it back."""
    sequences.write.partitionBy("length").parquet(output_path)
    written_df = sequences.sparkSession.read.schema(sequences.schema).parquet(
        output_path
    )
    return written_df.select(*sequences.columns)


def split_into_powers_of_two(n_tokens: int, max_length: int) -> list[int]:
    """Split ``n_tokens`` into the fewest powers of two up to ``max_length``, largest first."""
    n_full, remainder = divmod(n_tokens, max_length)
    powers = (1 << bit for bit in reversed(range(remainder.bit_length())))
    return [max_length] * n_full + [power for power in powers if remainder & power]


@functools.lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text as packed token ids, from a tokenizer's JSON.

    A tokenizer that lowercases, drops whitespace and splits on punctuation encodes each word
    independently. Words repeat often enough that caching their ids is several times faster, and
    alphabetic words can be passed directly to the tokenizer's model. A probe text checks for this
    behavior; any other tokenizer falls back to encoding whole texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        ids = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_word(word: bytes) -> bytes:
        if word.isalpha():
            ids = [token.id for token in model.tokenize(word.lower().decode())]
            return struct.pack(f"<{len(ids)}I", *ids)
        if word.endswith((b".", b",")) and word[-2:-1].isalpha():
            return word_cache[word[:-1]] + word_cache[word[-1:]]
        return encode(word)

    model = tokenizer.model
    word_cache = tasks.WordCache(encode_word)

    def encode_words(text: bytes) -> bytes:
        return b"".join(map(word_cache.__getitem__, text.split()))

    return (
        encode_words
        if encode_words(_TOKENIZER_PROBE_TEXT) == encode(_TOKENIZER_PROBE_TEXT)
        else encode
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    end_id: int,
    max_length: int,
) -> Iterator:
    encode = text_encoder(vocabulary.value)
    eos_bytes = struct.pack("<I", end_id)

    def iter_pieces() -> Iterator[tuple]:
        for document_id, text in tasks.iter_rows(batches):
            ids = encode(text) + eos_bytes
            start, n_tokens = 0, len(ids) // TOKEN_ID_BYTES
            for piece_index, length in enumerate(
                split_into_powers_of_two(n_tokens, max_length)
            ):
                piece_ids = ids[
                    start * TOKEN_ID_BYTES : (start + length) * TOKEN_ID_BYTES
                ]
                yield document_id, piece_index, start, length, n_tokens, piece_ids
                start += length

    for chunk in tasks.chunked(
        iter_pieces(), lambda piece: _ROW_OVERHEAD_BYTES + len(piece[-1])
    ):
        yield zip(*chunk, strict=True)
