"""Byte-level BPE tokenization of Arrow batches using the `tokenizers` library.

The library operates on characters, so each byte is mapped to a printable character. Encoding splits a batch into
segments at guaranteed pre-tokenizer boundaries, and caches the token ids of each distinct segment per task. Decoding
inverts the byte mapping and concatenates all bytes before decoding them as UTF-8, since tokens may split a character.

The split pattern is the one built into the library's byte-level pre-tokenizer. There are no special tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from guarded_lake.llm.batches import (
    RUN_BYTES,
    lengths_to_offsets,
    map_texts,
    iter_slices_by_size,
    get_utf8_buffers,
)
from guarded_lake.llm.corpus import read_documents

RANKS_FILE = "byte_bpe_50k.tiktoken"

_PIECES_PER_CALL = 512
_REMEMBERED_BYTES = 64 << 20
_DECODE_BATCH_TOKENS = RUN_BYTES // 4


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    unused_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(unused_chars)
        for char in map(chr, range(256))
    ]


def _build_split_point_table() -> np.ndarray:
    """Build a byte-pair lookup table of guaranteed split points: 1 for before the first byte, 2 for before the second.

    The pre-tokenizer always splits before the last whitespace character that precedes non-whitespace, and between
    an ASCII letter and a following ASCII non-letter.
    """
    byte = np.arange(256)
    is_letter = (ord("a") <= byte | 0x20) & (byte | 0x20 <= ord("z"))
    is_space = np.isin(byte, list(b" \t\n\v\f\r"))
    # Exclude the UTF-8 lead bytes that can start non-ASCII whitespace.
    is_non_space = (byte > 0x20) & ~np.isin(byte, [0xC2, 0xE1, 0xE2, 0xE3])
    return (
        np.outer(is_space, is_non_space)
        + 2 * np.outer(is_letter, (byte < 0x80) & ~is_letter)
    ).astype(np.uint8)


class BpeCodec:
    """Per-task BPE encoder and decoder with a cache of encoded segments."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        unicode_to_byte = {
            ord(char): byte for byte, char in enumerate(bytes_to_unicode())
        }
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        tokens = (id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1))
        self._bytes = pa.array(
            [
                token and token.translate(unicode_to_byte).encode("latin-1")
                for token in tokens
            ],
            pa.binary(),
        )
        self._lengths = pc.binary_length(self._bytes).fill_null(0).to_numpy()
        self._cuts = _build_split_point_table().ravel()
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_utf8_buffers(texts)
        split_flags = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = split_flags == 1
        is_split[1:-1] |= split_flags == 2
        is_split[text_offsets] = True
        (splits,) = np.nonzero(is_split)
        segments = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        dict_encoded = segments.dictionary_encode()
        ids_by_segment = self._ids_of(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_segment.offsets.take(np.searchsorted(splits, text_offsets)),
            ids_by_segment.values,
        )

    def offsets(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end character offsets. Tokens that share a character each span all of it."""
        data, text_offsets = get_utf8_buffers(texts)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        token_offsets = lengths_to_offsets(self._lengths[ids.flatten().to_numpy()])
        text_start = np.repeat(
            char_offsets[text_offsets[:-1]], ids.value_lengths().to_numpy()
        )
        starts = char_offsets[token_offsets[:-1] + 1] - 1
        ends = char_offsets[token_offsets[1:]]
        return tuple(
            pa.ListArray.from_arrays(ids.offsets, (pos - text_start).astype(np.int32))
            for pos in (starts, ends)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._bytes))
        )
        tokens = self._bytes.take(pc.if_else(is_in_range, flat_ids, None))
        list_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(list_offsets, tokens, mask=ids.is_null()), b""
        )

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        if self._known_pieces.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        batch_indices = pc.index_in(self._known_pieces, segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        cache_misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_pieces) + np.arange(
            len(cache_misses)
        )
        self._known_pieces = pa.concat_arrays([self._known_pieces, cache_misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(cache_misses)]
        )
        return self._known_ids.take(cache_indices)

    def _encode_each(self, segments: pa.Array) -> pa.ListArray:
        words = segments.to_numpy(zero_copy_only=False).tolist()
        chunks = (
            words[start : start + _PIECES_PER_CALL]
            for start in range(0, len(words), _PIECES_PER_CALL)
        )
        encoded = (
            self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            ).ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(self._lengths[ids]), get_utf8_buffers(segments)[1]
            ),
            ids,
        )

    def _forget(self) -> None:
        self._known_pieces, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer, serialized as `tokenizers` JSON so executors don't need the vocabulary file."""

    definition: str

    @classmethod
    def from_ranks(cls, path: str | Path | None = None) -> ByteBpe:
        """Load a file with one base64 token and its rank per line. Defaults to `RANKS_FILE` in $TOKENIZER_DIR.

        Any two tokens that concatenate to a third form a merge rule, prioritized by the merged token's rank.
        """
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        byte_to_char = bytes_to_unicode()
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        splits = (
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in ranks and right in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def encode(
        self, text: Column | str, offsets: bool = False, round_trip: bool = False
    ) -> Column:
        """Encode text into a struct with its token `ids`, without truncation. Null or empty text has no tokens.

        `offsets` adds the tokens' character offsets as `starts` and `ends`. `round_trip` adds the bytes `decoded`
        from the ids in the same pass.
        """
        tokenizer_json = self.definition

        def make_encoder() -> Callable[[pa.Array], pa.Array]:
            codec = BpeCodec(tokenizer_json)

            def encode_batch(texts: pa.Array) -> pa.Array:
                fields = {"ids": codec.encode(texts)}
                if offsets:
                    fields["starts"], fields["ends"] = codec.offsets(
                        texts, fields["ids"]
                    )
                if round_trip:
                    fields["decoded"] = codec.decode(fields["ids"])
                return pa.StructArray.from_arrays(list(fields.values()), list(fields))

            return encode_batch

        schema = (
            "ids array<int>"
            + ", starts array<int>, ends array<int>" * offsets
            + ", decoded binary" * round_trip
        )
        return map_texts(text, make_encoder, schema)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes, or to null if the array is null or contains a null or unknown id."""
        tokenizer_json = self.definition

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = None
            for batch in batches:
                codec = codec or BpeCodec(tokenizer_json)
                for row_slice in iter_slices_by_size(
                    batch.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_TOKENS
                ):
                    yield codec.decode(batch[row_slice])

        return arrow_udf(decode_batches, "binary")(ids)

    def decode_text(self, ids: Column | str) -> Column:
        """Like `decode`, but return a string. Incomplete UTF-8 sequences are replaced with U+FFFD."""
        return make_valid_utf8(self.decode(ids).cast("string"))


def tokenize(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize documents into `doc_id`, `n_tokens`, SHA-256 digests of the decimal ids and decoded bytes, and `ids`.

    Returns one row per input row, including duplicates and rows with a null id. Only `doc_id` and `text` are read.
    """
    return docs_df.select(
        "doc_id", tokenizer.encode("text", round_trip=True).alias("tokens")
    ).selectExpr(
        "doc_id",
        "bigint(size(tokens.ids)) AS n_tokens",
        "sha2(array_join(CAST(tokens.ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
        "tokens.ids",
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenize(read_documents(spark, sf_dir), ByteBpe.from_ranks()).drop("ids")
