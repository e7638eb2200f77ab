"""Exact multi-pattern substring search without a cross join.

The search values are sensitive, so they never appear as literals in a query plan.
"""

from __future__ import annotations

import secrets
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    contains,
    explode,
    expr,
    isnotnull,
    least,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_instr,
    sha2,
    size,
    unhex,
    when,
)

from guarded_lake.functions.crypto import sha256
from guarded_lake.operators.joins import broadcast_if_small, join_dimension
from guarded_lake.operators.protection import make_secret_columns
from guarded_lake.operators.shaping import with_column_evaluated_once
from guarded_lake.session import materialize

# Lists within these limits on value count and length are matched with a single regex instead of a join.
INLINE_VALUES = 1_000
INLINE_VALUE_LENGTH = 200

# Candidates are found by a short prefix (`lead`). Values that fit in the join key (`head`) match by equi-join alone.
_PREFIX_LENGTH = 6
_JOIN_KEY_LENGTH = 48


def find_contained_values(
    rows: DataFrame, text: str, values: DataFrame, carry: Sequence[Column | str]
) -> DataFrame:
    """Return the distinct combinations of `carry` columns and each `value` found in `text`. Both inputs may be large.

    Candidate substrings are extracted and joined to the values' prefixes. The value lengths for each prefix determine
    which join keys to derive from a candidate. Only values longer than the join key are checked against the full text.
    """
    values = _drop_empty_values(values).distinct()
    keyed_values = values.selectExpr(
        f"left(value, {_JOIN_KEY_LENGTH}) AS head", "value"
    )
    prefix = expr(f"left(head, {_PREFIX_LENGTH}) AS lead")
    lengths_by_prefix = keyed_values.groupBy(prefix).agg(
        collect_set(F.length("head")).alias("lengths")
    )
    prefix_patterns, has_long_values = _build_prefix_patterns(
        keyed_values.select(prefix, F.length("value") > _JOIN_KEY_LENGTH).toDF(
            "lead", "is_long"
        )
    )

    passthrough_cols = rows.select(*carry).columns
    digest = unhex(sha2(text, 256)).alias("_whole_text")
    with_substrings = with_column_evaluated_once(
        rows,
        "stretch",
        _extract_candidate_substrings(rows.sparkSession, col(text), prefix_patterns),
    )
    candidates = with_substrings.filter(size("stretch") > 0)
    # Drop the full text before exploding, to avoid copying it for every candidate substring.
    substrings = candidates.select(*carry, digest, "stretch").withColumn(
        "stretch", explode("stretch")
    )
    candidate_prefixes = array_distinct(
        array(
            *[
                left("stretch", lit(length))
                for length in prefix_patterns or [_PREFIX_LENGTH]
            ]
        )
    )
    prefix_matches = join_dimension(
        substrings.withColumn("lead", explode(candidate_prefixes)),
        lengths_by_prefix,
        "lead",
    )
    keyed_candidates = prefix_matches.withColumn(
        "head", expr("explode(transform(lengths, length -> left(stretch, length)))")
    )
    key_matches = join_dimension(keyed_candidates, keyed_values, "head")
    matches = key_matches.filter("head = value").select(*passthrough_cols, "value")
    if has_long_values:
        long_texts = (
            candidates.filter(octet_length(text) > _JOIN_KEY_LENGTH)
            .select(digest, text)
            .distinct()
        )
        with_text = join_dimension(
            key_matches.filter("head != value"), long_texts, "_whole_text"
        )
        matches = matches.union(
            with_text.filter(contains(text, "value")).select(*passthrough_cols, "value")
        )
    return matches.distinct()


def flag_substring_matches(
    rows: DataFrame, text: str, values: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether `text` contains any `value`. Null text yields null.

    A short list of distinct values is matched with a regex. Otherwise, matches are found with a join, and the digests
    of matching texts are joined back to `rows`. The rows are shuffled only if the digests are too large to broadcast.
    """
    values = _drop_empty_values(values).distinct()
    value_if_short = when(F.length("value") <= INLINE_VALUE_LENGTH, col("value"))
    inline_values = [
        value
        for (value,) in values.select(value_if_short).limit(INLINE_VALUES + 1).collect()
    ]
    if len(inline_values) <= INLINE_VALUES and None not in inline_values:
        (pattern,) = make_secret_columns(
            rows.sparkSession, _build_alternation_regex(inline_values).encode()
        )
        return rows.withColumn(flag_col, regexp_instr(text, pattern.cast("string")) > 0)
    # The digests are persisted, so use a secret salt to prevent brute-forcing short texts.
    (salt,) = make_secret_columns(rows.sparkSession, secrets.token_bytes(16))
    digest = sha256(salt, col(text).cast("binary")).alias("_text_digest")
    matched_digests = materialize(
        find_contained_values(rows, text, values, [digest]).drop("value").distinct()
    )
    match_flags = broadcast_if_small(
        matched_digests.withColumn(flag_col, lit(True)), "_text_digest", joins=1
    )
    flagged = join_dimension(
        rows.select("*", digest), match_flags, "_text_digest", "left"
    ).drop("_text_digest")
    return flagged.withColumn(flag_col, when(isnotnull(text), isnotnull(flag_col)))


def _drop_empty_values(values: DataFrame) -> DataFrame:
    """Drop nulls, which never match, and empty strings, which always match."""
    return values.select("value").filter(col("value") != "")


def _build_prefix_patterns(prefixes: DataFrame) -> tuple[dict[int, str], bool]:
    """Return a character-class regex for each prefix length, and whether any value is longer than the join key.

    Non-ASCII characters are treated as a single range, which bounds the amount of data collected to the driver.
    """
    prefix_chars = prefixes.selectExpr(
        "length(lead) AS length",
        "is_long",
        "posexplode(split(lead, '')) AS (place, character)",
    )
    code = least(F.ascii("character"), lit(128))
    codes_by_position = prefix_chars.groupBy("length", "place").agg(
        collect_set(code), bool_or("is_long")
    )
    prefix_patterns = defaultdict(str)
    has_long_values = False
    for length, _, codes, is_long in sorted(codes_by_position.collect()):
        ranges = [
            _escape_regex(chr(code)) if code < 128 else r"\x{80}-\x{10ffff}"
            for code in sorted(codes)
        ]
        prefix_patterns[length] += f"[{''.join(ranges)}]"
        has_long_values |= is_long
    return prefix_patterns, has_long_values


def _extract_candidate_substrings(
    spark: SparkSession, text: Column, shapes: dict[int, str]
) -> Column:
    """Extract distinct, possibly overlapping substrings, up to the join key length, that start with a prefix match."""
    prefix_regex = "|".join(shapes.values()) or "(?!)"
    (pattern,) = make_secret_columns(
        spark, f"(?s)(?={prefix_regex})(?=(.{{1,{_JOIN_KEY_LENGTH}}}))".encode()
    )
    return array_distinct(regexp_extract_all(text, pattern.cast("string"), 1))


def _build_alternation_regex(values: Iterable[str]) -> str:
    """Build a regex that matches any of the literal values.

    Trying every value at every position is slow, so a lookahead first checks the next few characters against
    character classes built from the values' prefixes. This rules out nearly all positions.
    """
    values_by_prefix_length = defaultdict(set)
    for value in values:
        values_by_prefix_length[min(len(value), _PREFIX_LENGTH)].add(value)
    branches = []
    for prefix_length, group in sorted(values_by_prefix_length.items()):
        lookahead = "".join(
            f"[{_escape_regex(sorted({value[index] for value in group}))}]"
            for index in range(prefix_length)
        )
        branches.append(
            f"(?={lookahead})(?:{'|'.join(map(_escape_regex, sorted(group)))})"
        )
    return "|".join(branches) or "(?!)"


def _escape_regex(characters: Iterable[str]) -> str:
    return "".join(
        char if char.isascii() and char.isalnum() else f"\\x{{{ord(char):x}}}"
        for char in characters
    )
