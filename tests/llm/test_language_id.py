from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from guarded_lake.llm import language_id
from guarded_lake.llm.language_id import document_languages, fit_language_model
from tests.llm.support import SYLLABLES, index_by_id, generate_text, table
from tests.support import table_rows

SCHEMA = "doc_id bigint, text string, lang string"
TRAINING = [
    (100 * lang_index + n, generate_text(n, 60, lang), lang)
    for lang_index, lang in enumerate(SYLLABLES)
    for n in range(6)
]
TRAINING += [(900, "a", "north")]
UNUSABLE_ROWS = [
    (901, None, "north"),
    (902, "", "west"),
    (903, "unlabelled", None),
    (None, "no id", "west"),
    TRAINING[0],
]


def reference_code_length(
    training_texts: list[str], text: str, order: int = 3
) -> float:
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusions."""
    context_counts = defaultdict(Counter)
    for data in (b"\xff" * order + sample.encode() for sample in training_texts):
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts[data[pos - length : pos]]
                for length in range(order, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[data[pos]] or len(counts)))
            if data[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, TRAINING + UNUSABLE_ROWS, SCHEMA), order=3)


@pytest.mark.parametrize("run_bytes", [5, 1 << 20])
def test_code_lengths_match_reference_implementation(model, monkeypatch, run_bytes):
    monkeypatch.setattr(language_id, "RUN_BYTES", run_bytes)
    texts = [
        generate_text(50, 12),
        "",
        "a",
        "th",
        "\u4e16\u754c \x00 ?",
        generate_text(51, 12, "east"),
        "",
    ]
    assert list(model.trees) == sorted(SYLLABLES)
    samples = [
        [text for _, text, lang in TRAINING if lang == model_lang]
        for model_lang in model.trees
    ]
    expected = [
        [reference_code_length(sample, text) for sample in samples] for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"the", b"zzz", b"zth", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.trees["north"].bits(ngrams)).sum() == pytest.approx(1)


def test_identify_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    mixed_language_text = (
        generate_text(1, 2000, "north") + " " + generate_text(2, 200_000, "south")
    )
    texts = [None, "", "12 - 3!", generate_text(60, 3, "east"), mixed_language_text]
    rows_by_id = index_by_id(
        table(spark, enumerate(texts)).select("doc_id", model.identify("text"))
    )
    assert [rows_by_id[doc_id][1].lang for doc_id in range(5)] == [
        "und",
        "und",
        "und",
        "east",
        "south",
    ]
    assert [round(rows_by_id[doc_id][1].score) for doc_id in range(5)] == [
        0,
        0,
        0,
        1,
        1,
    ]


def test_tie_resolves_to_first_language(spark, model):
    tied_model = language_id.LanguageModel(
        3, dict.fromkeys(["a", "b"], model.trees["north"])
    )
    assert table(spark, [(1, "thing")]).select(tied_model.identify("text")).first()[0][
        :2
    ] == ("a", 0.5)


def test_empty_model_returns_undetermined(spark):
    empty_model = fit_language_model(table(spark, [], SCHEMA))
    assert table(spark, [(1, "words")]).select(empty_model.identify("text")).first()[0][
        :2
    ] == ("und", 0)


def test_accuracy_on_held_out_documents(spark, corpus):
    rows_by_id = index_by_id(document_languages(spark, corpus))
    docs = table_rows(corpus, "documents")
    assert all(
        rows_by_id[doc["doc_id"]].held_out
        == (zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1)
        for doc in docs
    )
    held_out = [doc for doc in docs if rows_by_id[doc["doc_id"]].held_out]
    assert (
        np.mean(
            [rows_by_id[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.96
    )
