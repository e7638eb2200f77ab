"""The lake's shared CSV parser. Maps fields to table columns by header name, ignoring case and order.

Missing columns and empty fields become null, and values are neither trimmed nor cast. If a record's field count differs
from the header's, or it has an improperly closed quote, its raw text is also stored in `_malformed_record`.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    lower,
    map_from_arrays,
    struct,
    to_json,
    transform,
    when,
)

from guarded_lake.functions.csv_text import (
    field_values,
    file_text,
    has_broken_quotes,
    is_utf8,
    split_records,
)
from guarded_lake.operators.shaping import with_column_evaluated_once
from guarded_lake.operators.validation import MALFORMED_RECORD
from guarded_lake.policy import RESERVED_NAMES, TablePolicy
from guarded_lake.sources.files import FILE_BYTES

BROKEN_QUOTES = "_broken_quotes"

_VALID_NAME_PATTERN = rf"\A(?!({'|'.join(RESERVED_NAMES)})\z)[a-z][a-z0-9_]{{0,63}}\z"
_DUPLICATE_COUNT_EXPR = (
    "size(filter(slice(_written, 1, place), earlier -> earlier = name))"
)
_COLUMN_NAMES_EXPR = f"""transform(_written, (name, place) -> IF(
    (array_contains(_declared, name) OR name RLIKE r'{_VALID_NAME_PATTERN}') AND {_DUPLICATE_COUNT_EXPR} = 0,
    name,
    concat_ws('_', 'x', left(regexp_replace(name, '[^a-z0-9]+', '_'), 40), left(md5({_DUPLICATE_COUNT_EXPR} || ':' || name), 8))
))"""


def lowercase_names_array(names: Iterable[str]) -> Column:
    """Return the lowercased names as an array column. A single literal builds much faster than one per name."""
    return from_json(lit(json.dumps([name.lower() for name in names])), "array<string>")


def resolve_aliases(header_names: Column, policy: TablePolicy) -> Column:
    """Replace each alias in an array of lowercase header names with its canonical column name."""
    if not policy.aliases:
        return header_names
    alias_map = map_from_arrays(
        lowercase_names_array(policy.aliases),
        lowercase_names_array(policy.aliases.values()),
    )
    return transform(header_names, lambda name: coalesce(alias_map[name], name))


def with_column_names(
    files_df: DataFrame, header: Column, policy: TablePolicy
) -> DataFrame:
    """Add the lowercase header names as `_written` and their target column names as `_names`.

    Duplicate, reserved or invalid names are sanitized and given a hash suffix to keep them unique.
    """
    lowercased_df = files_df.withColumns(
        {
            "_header": lower(header),
            "_declared": lowercase_names_array(policy.declared_columns),
        }
    )
    resolved_df = with_column_evaluated_once(
        lowercased_df, "_written", resolve_aliases(field_values("_header"), policy)
    )
    return resolved_df.withColumn("_names", expr(_COLUMN_NAMES_EXPR))


def parse_csv_cells(files_df: DataFrame, policy: TablePolicy) -> DataFrame:
    """Parse records from `file_bytes`, which holds small UTF-8 files or splits of large ones, each with a header.

    Each record keeps its file's other columns, and `_broken_quotes` flags records with invalid quoting.
    """
    passthrough_columns = [
        column for column in files_df.columns if column != FILE_BYTES
    ]
    content = col(FILE_BYTES)
    record_arrays_df = with_column_evaluated_once(
        files_df.filter(is_utf8(content)), "_records", split_records(file_text(content))
    ).drop(FILE_BYTES)
    positions_expr = (
        "transform(_wanted, name -> int(array_position(_names, name)) - 1) AS _places"
    )
    records_df = (
        with_column_names(record_arrays_df, get("_records", 0), policy)
        .withColumn("_wanted", lowercase_names_array(policy.columns))
        .selectExpr(
            *passthrough_columns,
            positions_expr,
            "size(_names) AS _width",
            "slice(_records, 2, size(_records)) AS _records",
        )
        .selectExpr(
            *passthrough_columns, "_places", "_width", "explode(_records) AS _record"
        )
    )
    broken_quotes = has_broken_quotes(col("_record")).alias(BROKEN_QUOTES)
    parsed_df = with_column_evaluated_once(
        records_df,
        "_parsed",
        struct(field_values("_record").alias("_fields"), broken_quotes),
    )
    return parsed_df.select("*", "_parsed.*").selectExpr(
        *passthrough_columns,
        *[
            f"nullif(get(_fields, _places[{index}]), '') AS `{name}`"
            for index, name in enumerate(policy.columns)
        ],
        f"IF({BROKEN_QUOTES} OR size(_fields) != _width, _record, NULL) AS {MALFORMED_RECORD}",
        BROKEN_QUOTES,
    )


def cast_to_delivery_schema(records_df: DataFrame, policy: TablePolicy) -> DataFrame:
    """Cast parsed records to their declared column types for curation.

    A failed cast also marks the record as malformed. A malformed record's fields may be misaligned, e.g. an SSN
    shifted into a plaintext column. They are therefore set to null and only the record's text is kept, which is
    encrypted in quarantine.
    """
    types = {column: policy.delivered_types[column] for column in policy.columns}
    cast_exprs = {
        column: f"try_cast(`{column}` AS {data_type})"
        for column, data_type in types.items()
    }
    if cast_failure_exprs := [
        f"(`{name}` IS NOT NULL AND {cast_exprs[name]} IS NULL)"
        for name in types
        if types[name] != "string"
    ]:
        malformed_json = when(
            expr(" OR ".join(cast_failure_exprs)), to_json(struct(*policy.columns))
        )
        records_df = records_df.withColumn(
            MALFORMED_RECORD, coalesce(MALFORMED_RECORD, malformed_json)
        )
    return records_df.drop(BROKEN_QUOTES).withColumns(
        {
            column: expr(f"IF({MALFORMED_RECORD} IS NULL, {cast_expr}, NULL)")
            for column, cast_expr in cast_exprs.items()
        }
    )
