"""Encrypt, decrypt and tokenise the sensitive columns of a table."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    expr,
    lit,
    nullif,
    raise_error,
    spark_partition_id,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
)

from guarded_lake.errors import KeyringError
from guarded_lake.functions import crypto
from guarded_lake.functions.csv_text import is_utf8
from guarded_lake.functions.parsing import as_column, parse_year
from guarded_lake.keys import KEY_BYTES, Keyring
from guarded_lake.operators.shaping import with_column_evaluated_once
from guarded_lake.policy import BIRTH_YEAR, KEY_ID, PATIENT_TOKEN, TablePolicy
from guarded_lake.session import to_ddl, create_local_df

ROW_TOKEN = "row_token"
LINK_TOKEN_BYTES = 16

_ROW_KEY_COLUMN = "_row_key"
_TASK_KEYS = 1024


class Cipher:
    """Column-level encryption and tokenisation using a keyring, bound to one Spark session.

    Spark prints literals in query plans, event logs and error messages, so keys are passed to executors as scalar
    subqueries over a local relation instead.

    Random GCM nonces are safe for only a few billion encryptions per key. Tasks are therefore assigned subkeys
    round-robin, each derived once from the current data key, the cipher's random salt and an index.
    Each row records all three in `key_id`, as `<data key id>.<salt>.<index>`.
    """

    def __init__(self, spark: SparkSession, keyring: Keyring):
        self._spark = spark
        self._keyring = keyring
        self._salt = secrets.token_hex(8)

    def token(self, value: Column | str) -> Column:
        """Return a deterministic keyed token: the hex HMAC-SHA256 of the value cast to a string."""
        return crypto.hmac_sha256(as_column(value).cast("string"), self._token_key)

    def link_token(self, value: Column | str) -> Column:
        """Return the truncated binary token that tables store and use as a join key."""
        return _truncate_token(self.token(value))

    def row_token(self, columns: Sequence[str]) -> Column:
        """Return a link token over several columns, which identifies a stored row despite randomised encryption."""
        return self.link_token(_as_json(columns))

    def record_token(self, policy: TablePolicy) -> Column:
        """Return a row token over all of a table's columns. Adding a null undeclared column does not change it."""
        declared_json = _as_json(policy.declared_columns)
        if not policy.undeclared:
            return self.link_token(declared_json)
        undeclared_json = to_json(
            struct(*sorted(policy.undeclared)), {"ignoreNullFields": "true"}
        )
        return self.link_token(
            concat_ws("", declared_json, nullif(undeclared_json, lit("{}")))
        )

    def with_links(self, df: DataFrame, policy: TablePolicy) -> DataFrame:
        """Add the patient token and birth year if missing, so that downstream jobs don't need to decrypt."""
        existing_cols, link_cols = set(df.columns), {}
        if policy.birthdate in existing_cols and BIRTH_YEAR not in existing_cols:
            link_cols[BIRTH_YEAR] = parse_year(policy.birthdate)
        if policy.subject in existing_cols and PATIENT_TOKEN not in existing_cols:
            link_cols[PATIENT_TOKEN] = self.link_token(policy.subject)
        return df.withColumns(link_cols)

    def with_link_tokens(
        self, df: DataFrame, output_col: str, values: Column
    ) -> DataFrame:
        """Add link tokens for an array of values. Lambdas can't contain subqueries, so the key is passed as columns."""
        key = crypto.MacKey(col("_inner"), col("_outer"))
        with_key = df.withColumns(
            {"_inner": self._token_key.inner, "_outer": self._token_key.outer}
        )
        tokens = transform(
            values, lambda value: _truncate_token(crypto.hmac_sha256(value, key))
        )
        return with_key.withColumn(output_col, tokens).drop("_inner", "_outer")

    def seal(self, df: DataFrame, policy: TablePolicy) -> DataFrame:
        """Add the link columns that the table stores and encrypt the policy's sensitive columns."""
        encrypted_cols = {
            column: crypto.encrypt(
                col(column), col(_ROW_KEY_COLUMN), _associated_data(policy, column)
            )
            for column in policy.sensitive
            if column in df.columns
        }
        linked = self.with_links(df, policy)
        if policy.subject not in policy.sensitive:
            linked = linked.drop(PATIENT_TOKEN)
        if not encrypted_cols:
            return linked
        return (
            linked.withColumns(self._task_key)
            .withColumns(encrypted_cols)
            .drop(_ROW_KEY_COLUMN)
        )

    def seal_as_fernet(self, df: DataFrame, policy: TablePolicy) -> DataFrame:
        """Encrypt sensitive values as Fernet tokens using the newest Fernet key, without adding columns."""
        key = self.fernet_keys[0]
        columns = policy.sealed_columns
        bodies = struct(
            *[
                crypto.build_fernet_body(col(column), key).alias(column)
                for column in columns
            ]
        )
        tokens = {
            column: crypto.sign_fernet_body(col("_bodies")[column], key)
            for column in columns
        }
        return (
            with_column_evaluated_once(df, "_bodies", bodies)
            .withColumns(tokens)
            .drop("_bodies")
        )

    def unseal(self, df: DataFrame, policy: TablePolicy) -> DataFrame:
        """Decrypt a table. Any decryption error fails the job, to prevent data loss in a later write."""
        if not policy.sealed_columns:
            return df
        unknown_key_error = raise_error(
            concat(lit("no key opens the rows sealed under "), col(KEY_ID))
        )
        return self._open(
            df, policy, coalesce(self._row_key, unknown_key_error), strict=True
        )

    def try_unseal(self, df: DataFrame, policy: TablePolicy) -> DataFrame:
        """Decrypt a GCM- or Fernet-encrypted table, returning null for values that fail to decrypt."""
        if KEY_ID in df.columns:
            return self._open(df, policy, self._row_key, strict=False)
        columns = [column for column in policy.sensitive if column in df.columns]
        decoded = df.withColumns(
            {column: crypto.decode_fernet_token(col(column)) for column in columns}
        )
        return decoded.withColumns(
            {
                column: crypto.fernet_decrypt(col(column), self.fernet_keys)
                for column in columns
            }
        )

    def opens(self, ciphertext: Column, table: Column, column: Column) -> Column:
        """Return whether a ciphertext authenticates under its row's key for the given table and column."""
        return crypto.decrypt(
            ciphertext, self._row_key, concat_ws(".", table, column)
        ).isNotNull()

    @cached_property
    def fernet_keys(self) -> list[crypto.FernetKey]:
        """The Fernet keys, newest first. Each has a signing key (first half) and an encryption key (second half)."""
        if not self._keyring.fernet_keys:
            raise KeyringError(
                "Fernet tokens can't be read or made: no Fernet key was supplied"
            )
        key_parts = [
            self._hidden(*crypto.compute_hmac_pads(key[:16]), key[16:])
            for key in self._keyring.fernet_keys
        ]
        return [
            crypto.FernetKey(crypto.MacKey(inner, outer), encryption_key)
            for inner, outer, encryption_key in key_parts
        ]

    def _open(
        self, df: DataFrame, policy: TablePolicy, key: Column, strict: bool
    ) -> DataFrame:
        decrypted_cols = {
            column: crypto.decrypt(
                col(column),
                col(_ROW_KEY_COLUMN),
                _associated_data(policy, column),
                strict,
            )
            for column in policy.sensitive
            if column in df.columns
        }
        typed_cols = {
            column: decrypted_cols[column].cast(policy.types[column])
            for column in decrypted_cols.keys() & policy.types.keys()
        }
        return (
            df.withColumn(_ROW_KEY_COLUMN, key)
            .withColumns(decrypted_cols | typed_cols)
            .drop(KEY_ID, _ROW_KEY_COLUMN)
        )

    @cached_property
    def _task_key(self) -> dict[str, Column]:
        """Column expressions for the current task's encryption key and its ID."""
        if self._keyring.current_id is None:
            raise KeyringError(
                "sensitive columns can't be stored: no encryption key was supplied"
            )
        data_key = self._keyring.data_keys[self._keyring.current_id]
        id_prefix = f"{self._keyring.current_id}.{self._salt}."
        derived_keys = (
            hashlib.sha256(data_key + f"{id_prefix}{index}".encode()).digest()
            for index in range(_TASK_KEYS)
        )
        (packed_keys,), key_index = (
            self._hidden(b"".join(derived_keys)),
            spark_partition_id() % _TASK_KEYS,
        )
        return {
            KEY_ID: concat(lit(id_prefix), key_index),
            _ROW_KEY_COLUMN: substring(
                packed_keys, key_index * KEY_BYTES + 1, KEY_BYTES
            ),
        }

    @cached_property
    def _row_key(self) -> Column:
        """The key derived from a row's `key_id`, or null if its data key is not in the keyring."""
        data_keys = self._keyring.data_keys
        if not data_keys:
            raise KeyringError(
                "sensitive columns can't be read: no encryption key was supplied"
            )
        secret_cols = self._hidden(*data_keys.values())
        data_key = coalesce(
            *[
                when(data_key_id() == key_id, key)
                for key_id, key in zip(data_keys, secret_cols)
            ]
        )
        return crypto.sha256(data_key, col(KEY_ID).cast("binary"))

    @cached_property
    def _token_key(self) -> crypto.MacKey:
        if not self._keyring.token_key:
            raise KeyringError(
                "identifiers can't be tokenised: no token key was supplied"
            )
        return crypto.MacKey(
            *self._hidden(*crypto.compute_hmac_pads(self._keyring.token_key))
        )

    def _hidden(self, *values: bytes) -> list[Column]:
        return make_secret_columns(self._spark, *values)


def make_secret_columns(spark: SparkSession, *values: bytes) -> list[Column]:
    """Wrap binary constants in scalar subqueries to keep their values out of query plans."""
    column_types = {f"secret_{index}": "binary" for index in range(len(values))}
    secrets_df = create_local_df(spark, [values], to_ddl(column_types))
    return [secrets_df.select(name).scalar() for name in column_types]


def data_key_id() -> Column:
    """Extract the keyring's data key ID from an encrypted row's `key_id`."""
    return substring_index(KEY_ID, ".", 1)


def filled_cells(columns: Sequence[str]) -> Column:
    """Count each row's non-null values in `columns`."""
    return expr(" + ".join(f"int(`{column}` IS NOT NULL)" for column in columns) or "0")


def is_text(value: Column) -> Column:
    """Return whether the bytes are valid UTF-8, or Latin-1 without control characters. Ciphertext is rarely either."""
    return is_utf8(value) | ~decode(value, "ISO-8859-1").rlike(
        r"[\x00-\x08\x0E-\x1F\x7F-\x9F]"
    )


def as_text(value: Column) -> Column:
    """Decode bytes as UTF-8, falling back to Latin-1."""
    return when(is_utf8(value), value.cast("string")).otherwise(
        decode(value, "ISO-8859-1")
    )


def _truncate_token(token: Column) -> Column:
    return unhex(substring(token, 1, 2 * LINK_TOKEN_BYTES))


def _as_json(columns: Sequence[str]) -> Column:
    return to_json(array(*[col(column).cast("string") for column in columns]))


def _associated_data(policy: TablePolicy, column: str) -> str:
    """Return the associated data (AAD) that binds a ciphertext to its column, so it can't be decrypted in another."""
    return f"{policy.name}.{column}"
