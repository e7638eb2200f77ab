from __future__ import annotations

import base64
import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from guarded_lake.llm import byte_bpe
from guarded_lake.llm.byte_bpe import (
    RANKS_FILE,
    ByteBpe,
    BpeCodec,
    token_round_trip,
    tokenize,
)
from tests.llm.support import index_by_id, generate_text, table
from tests.support import to_multiset, table_rows

# The pre-tokenization regex that corresponds to the BPE merge ranks.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT = st.text(
    "sStrelvdm'  \n\r\t.1\x00\x1c\x85\u00a0\u2003\u3000\u00e9\u0301\u4e16\U0001f600",
    max_size=25,
)
TEXTS = st.lists(
    EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=0x2FFF), max_size=10),
    max_size=5,
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_ranks()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BpeCodec(vocabulary.definition)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="module")
def plain_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def build_digest_row(doc_id: int | None, text: str, ids: list[int]) -> tuple:
    return (
        doc_id,
        len(ids),
        *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ),
    )


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS)
def test_ids_offsets_and_decoding_match_reference_tokenizers(
    codec, library, plain_ids, texts
):
    batch = pa.array(["skipped", *texts])[1:]
    ids = codec.encode(batch)
    assert ids.to_pylist() == [plain_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]
    spans = [
        list(zip(*bounds))
        for bounds in zip(
            *(offsets.to_pylist() for offsets in codec.offsets(batch, ids))
        )
    ]
    assert spans == [library.encode(text).offsets for text in texts]


def test_cache_eviction_does_not_change_token_ids(codec, plain_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 500)
    for text in (generate_text(seed, 30) for seed in range(5)):
        assert codec.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_encodes_edge_case_rows_without_truncation(spark, vocabulary, plain_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (4, generate_text(1, 400_000)),
        (5, "a" * 20_000),
        *[(None, "x")] * 2,
    ]
    expected = [
        build_digest_row(doc_id, text or "", plain_ids(text or ""))
        for doc_id, text in rows
    ]
    assert to_multiset(
        tokenize(table(spark, rows), vocabulary).drop("ids")
    ) == to_multiset(expected)
    assert tokenize(table(spark, []), vocabulary).collect() == []
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert tokenize(invalid_utf8_df, vocabulary).first().ids == plain_ids("a\ufffd")


def test_decoding_joins_multi_token_characters_and_replaces_invalid_utf8(
    spark, vocabulary, plain_ids
):
    emoji_ids = plain_ids("\U0001f600")
    assert len(emoji_ids) > 1
    id_lists = [emoji_ids, emoji_ids[:1], [], None, [1, None], [-1], [10**6]]
    decoded = index_by_id(
        table(spark, enumerate(id_lists), "n int, ids array<int>").select(
            "n", vocabulary.decode_text("ids")
        )
    )
    assert [decoded[i][1] for i in range(7)] == [
        "\U0001f600",
        "\ufffd",
        "",
        None,
        None,
        None,
        None,
    ]
    (tokens,) = (
        table(spark, [(1, "a\U0001f600")])
        .select(vocabulary.encode("text", offsets=True))
        .first()
    )
    assert list(zip(tokens.starts, tokens.ends)) == [(0, 1)] + [(1, 2)] * len(emoji_ids)


def test_corpus_round_trip_matches_reference_tokenizer(spark, corpus, plain_ids):
    expected = [
        build_digest_row(doc["doc_id"], doc["text"], plain_ids(doc["text"]))
        for doc in table_rows(corpus, "documents")
    ]
    assert to_multiset(token_round_trip(spark, corpus)) == to_multiset(expected)
