from __future__ import annotations

import zlib

import numpy as np
import pytest

from guarded_lake.llm.quality import fit_quality_model, quality_scores
from guarded_lake.llm.training import Calibration, sample_labelled_texts
from tests.llm.support import index_by_id, generate_text, table
from tests.support import table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_spam(seed: int, num_words: int) -> str:
    """Generate synthetic spam text."""
    return generate_text(seed, num_words).upper().replace(" ", "!!! $$$ ")


def test_scores_unseen_and_edge_case_texts(spark):
    docs = [
        (n, generate_text(n, 150) if n % 3 else generate_spam(n, 100))
        for n in range(150)
    ] + [(200, None), (201, ""), (None, "a")]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (200, 0),
        (201, 1),
        (None, 1),
        (5, None),
        (4, 1),
        (7, 9),
    ]
    model = fit_quality_model(
        table(spark, docs + docs[:3]), table(spark, labels, LABELS_SCHEMA)
    )
    spam_with_clean_prefix = generate_text(502, 1000) + generate_spam(503, 100_000)
    texts = [
        generate_text(500, 150),
        generate_spam(501, 100),
        spam_with_clean_prefix,
        None,
        "",
        generate_text(500, 150),
    ]
    rows_by_id = index_by_id(
        table(spark, enumerate(texts)).select("doc_id", model.score("text"))
    )
    clean_score, spam_score, long_score, null_score, empty_score, duplicate_score = (
        rows_by_id[doc_id][1] for doc_id in range(len(texts))
    )
    assert clean_score > 0.9 and spam_score < 0.2 and long_score < 0.2
    assert 0 < null_score == empty_score < 1 and duplicate_score == clean_score


def test_short_text_is_not_rejected_for_footer_shared_by_both_classes(spark):
    footer = generate_text(900, 40)
    clean_docs = [
        (n, generate_text(n, 150) + f"\n{footer}" * (n == 0)) for n in range(600)
    ]
    spam_docs = [(n, f"{generate_spam(n, 100)}\n{footer}") for n in range(600, 800)]
    model = fit_quality_model(
        table(spark, clean_docs + spam_docs),
        table(spark, [(n, int(n < 600)) for n in range(800)], LABELS_SCHEMA),
    )
    short_docs_df = table(
        spark,
        [
            (1, f"{generate_text(901, 25)}\n{footer}"),
            (2, f"{generate_spam(902, 80)}\n{footer}"),
        ],
    )
    rows_by_id = index_by_id(short_docs_df.select("doc_id", model.score("text")))
    assert rows_by_id[1][1] > 0.5 > rows_by_id[2][1]


@pytest.mark.parametrize("labelled", [0, 12])
def test_accepts_by_default_with_insufficient_labels(spark, labelled):
    docs_df = table(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(labelled)]
    )
    model = fit_quality_model(
        docs_df,
        table(spark, [(doc_id, 1) for doc_id in range(labelled)], LABELS_SCHEMA),
    )
    assert (
        table(spark, [(1, generate_text(99, 30))])
        .select(model.score("text"))
        .first()[0]
        >= 0.5
    )


def test_sampling_applies_doc_and_byte_limits_without_truncating_texts(spark):
    docs_df = table(
        spark, [(doc_id, "x" * (100 if doc_id % 2 else 1)) for doc_id in range(200)]
    )
    sample_df = sample_labelled_texts(
        docs_df,
        docs_df.selectExpr("doc_id", "doc_id % 2 AS label"),
        max_docs=20,
        max_bytes=450,
    )
    assert sorted(len(row.text) for row in sample_df.collect()) == [1] * 20 + [100] * 5


def test_calibration_recovers_logistic_curve_and_stays_finite_on_separable_scores():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    fitted = Calibration.fit(
        scores, rng.logistic(size=20_000) < 3 * scores - 1, np.ones(20_000)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((3, -1), abs=0.15)
    assert (
        1
        < Calibration.fit(
            np.array([-900.0, -1, 1]), np.array([False, False, True]), np.ones(3)
        ).slope
        < 10
    )


def test_per_class_recall_on_held_out_documents(spark, corpus):
    rows_by_id = index_by_id(quality_scores(spark, corpus))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in rows_by_id.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    held_out = [
        label
        for label in table_rows(corpus, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    for quality, min_recall in ((1, 0.97), (0, 0.8)):
        predictions = [
            rows_by_id[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) > min_recall * len(predictions)
