"""Tag names and addresses in care notes that are not in any list of known values.

Training uses weak supervision instead of manual annotation: occurrences of a patient's own name or address
in their notes provide the labels. The model sees only word shapes and surrounding words, so it generalises to
relatives, other patients, misspellings and former addresses.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sha2,
    size,
    split,
    to_json,
    upper,
    when,
)

from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.shaping import with_column_evaluated_once
from guarded_lake.plans.leaks.free_text import MIN_MASKED_LENGTH, notes_with_patients
from guarded_lake.records import Records
from guarded_lake.session import materialize

# A word's numeric label is an index into this tuple.
ENTITY_LABELS = ("other", "name", "address")
CONTEXT_OFFSETS = (-3, -2, -1, 0, 1)
FEATURE_BUCKETS = 1 << 12

# Unlabelled identifiers act as negative examples in training, so the threshold is set below 0.5.
MIN_CONFIDENCE = 0.3
# Identifiers are rare, so their words are upweighted to offset the class imbalance.
IDENTIFIER_WEIGHT = 5.0

# Unicode private-use characters that replace the non-whitespace characters of a known value.
_LABEL_MARKERS = {"name": "\ue000", "address": "\ue001"}
# Capitalised words and numbers are normalised to their word shape, which keeps names out of the model.
_WORD_SHAPE_PATTERNS = ((r"\p{Lu}[\p{L}\p{M}'-]*+", "X"), (r"\d++", "9"))


def extract_word_contexts(notes: DataFrame) -> DataFrame:
    """Return one row per word of `notes_with_patients`, with word_no, its word-shape `context` and weak `label`."""
    full_name = concat("first_name", lit(" "), "last_name")
    marked_text = shape_text = col("note")
    for kind, value in (
        ("address", col("address")),
        ("name", full_name),
        ("name", upper(full_name)),
    ):
        known_value = when(length(value) >= MIN_MASKED_LENGTH, value).otherwise("")
        marked_text = replace(
            marked_text,
            known_value,
            regexp_replace(known_value, r"\S", _LABEL_MARKERS[kind]),
        )
    for pattern, shape in _WORD_SHAPE_PATTERNS:
        shape_text = regexp_replace(shape_text, pattern, shape)

    left_pad = array_repeat(lit("."), -min(CONTEXT_OFFSETS))
    right_pad = array_repeat(lit("X"), max(CONTEXT_OFFSETS))
    tokens_df = notes.filter(isnotnull("note")).select(
        "encounter",
        "taken_at",
        sha2(to_json(array("patient", "note")), 256).alias("note_digest"),
        isnotnull("last_name").alias("patient_known"),
        _split_words(marked_text).alias("marked"),
        concat(left_pad, _split_words(shape_text), right_pad).alias("shapes"),
    )
    shifted_shapes = [
        F.slice("shapes", pos + 1, size("marked")).alias(f"at_{pos}")
        for pos in range(len(CONTEXT_OFFSETS))
    ]
    words = tokens_df.select(
        "*", posexplode(arrays_zip("marked", *shifted_shapes)).alias("word_no", "word")
    )
    labels = [
        when(col("word.marked").contains(marker), ENTITY_LABELS.index(kind))
        for kind, marker in _LABEL_MARKERS.items()
    ]
    context = concat_ws(" ", *[f"word.at_{pos}" for pos in range(len(CONTEXT_OFFSETS))])
    labelled_words = words.withColumns(
        {"label": coalesce(*labels, lit(0)), "context": context}
    )
    return labelled_words.drop("marked", "shapes", "word")


def unlisted_identifiers(
    records: Records, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Find likely name and address spans that redaction by known values would miss.

    Returns encounter, taken_at, kind, first_word (1-based), words and confidence, but never the text.
    Phrases repeat across notes, so contexts are deduplicated before training and scoring.
    """
    words = extract_word_contexts(notes_with_patients(records).distinct())
    contexts = words.groupBy("context", "label").agg(
        count_if("patient_known").alias("examples")
    )
    scored_contexts = _fit_and_score(materialize(_with_features(contexts)))
    is_name = (
        col("odds")[ENTITY_LABELS.index("name")]
        >= col("odds")[ENTITY_LABELS.index("address")]
    )
    predictions = scored_contexts.filter("label = 0").select(
        "context",
        when(is_name, "name").otherwise("address").alias("kind"),
        (1 - col("odds")[0]).alias("confidence"),
    )
    flagged_contexts = materialize(
        predictions.filter(col("confidence") >= min_confidence)
    )
    flagged_words = join_dimension(
        words.filter("label = 0"), flagged_contexts, "context"
    )

    span_keys = ["encounter", "taken_at", "note_digest", "kind"]
    span_id = col("word_no") - row_number().over(
        Window.partitionBy(*span_keys).orderBy("word_no")
    )
    return (
        flagged_words.withColumn("run_no", span_id)
        .groupBy(*span_keys, "run_no")
        .agg(
            (F.min("word_no") + 1).alias("first_word"),
            count("*").alias("words"),
            F.round(avg("confidence"), 3).alias("confidence"),
        )
        .drop("note_digest", "run_no")
    )


def _fit_and_score(contexts: DataFrame) -> DataFrame:
    """Fit the classifier and add `odds`, the predicted probability of each class in `ENTITY_LABELS`.

    If the training data has fewer than two classes, every context is scored as "other".
    """
    train_df = contexts.filter("examples > 0")
    if len(train_df.select("label").distinct().collect()) < 2:
        return contexts.withColumn("odds", lit([1.0, 0.0, 0.0]))
    weight = col("examples") * when(col("label") > 0, IDENTIFIER_WEIGHT).otherwise(1.0)
    label_metadata = {"ml_attr": {"type": "nominal", "vals": ENTITY_LABELS}}
    classifier = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=1e-5,
        standardization=False,
        maxIter=20,
    )
    model = classifier.fit(
        train_df.withColumn("weight", weight).withMetadata("label", label_metadata)
    )
    return with_column_evaluated_once(
        model.transform(contexts), "odds", vector_to_array("probability")
    )


def _with_features(contexts: DataFrame) -> DataFrame:
    """Add hashed features of `context`: each word's last character and shape, plus shape bigrams.

    The leftmost word contributes only its last character. It often belongs to the previous sentence, which
    the model would otherwise overfit to.
    """
    positions = range(len(CONTEXT_OFFSETS))
    terms = [
        *[f"concat('{pos}$', right(shapes[{pos}], 1))" for pos in positions],
        *[f"concat('{pos}=', shapes[{pos}])" for pos in positions[1:]],
        *[
            f"concat('{pos}+', shapes[{pos}], ' ', shapes[{pos + 1}])"
            for pos in positions[1:-1]
        ],
    ]
    terms_df = contexts.withColumn("shapes", split("context", " ")).withColumn(
        "terms", array(*map(expr, terms))
    )
    hasher = HashingTF(
        numFeatures=FEATURE_BUCKETS, binary=True, inputCol="terms", outputCol="features"
    )
    return hasher.transform(terms_df).drop("shapes", "terms")


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S++"), 0)


def learned_note_identifier_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a name and address tagger on care notes and locate the identifiers that the other checks miss."""
    return unlisted_identifiers(Records.from_folder(spark, data_dir))
