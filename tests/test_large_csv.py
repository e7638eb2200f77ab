"""Test that CSV parsing is independent of split boundaries. Files are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import csv
import io
from random import Random

import pytest

from guarded_lake.errors import CheckFailed
from guarded_lake.plans.curation import site_files
from guarded_lake.plans.intake.reading import (
    LARGE_SENDER_POLICY,
    read_csv_file,
    read_large_csv_file,
)
from guarded_lake.policy import HEADER_ALIASES, TablePolicy
from guarded_lake.session import cached, create_local_df
from guarded_lake.sources import csv_bytes, csv_pieces
from guarded_lake.sources.csv_files import parse_csv_cells
from guarded_lake.sources.csv_pieces import load_pieces, plan_pieces
from tests.support import to_multiset, parse_csv_records, deliver, table_rows

TWO_COLUMN_POLICY = TablePolicy("any", columns=("a", "b"))


def parse_files_in_pieces(spark, folder, contents: list[bytes], piece_bytes: int):
    source = deliver(
        folder, {f"{file_id}.csv": content for file_id, content in enumerate(contents)}
    )
    files = [
        (file_id, f"file:{source}/{file_id}.csv") for file_id in range(len(contents))
    ]
    pieces_df = plan_pieces(
        create_local_df(spark, files, "file int, source_path string"), piece_bytes
    )
    return (
        parse_csv_cells(
            load_pieces(pieces_df, sum(map(len, contents))), TWO_COLUMN_POLICY
        ),
        pieces_df,
    )


@pytest.mark.parametrize("piece_bytes", [1, 7, 64, 100_000])
def test_split_read_returns_each_record_exactly_once(spark, tmp_path, piece_bytes):
    rng, buffer = Random(piece_bytes), io.StringIO()
    fields = [
        "",
        "x",
        "é\U0001f600",
        '"',
        "\n",
        '"\n"',
        ',"\n',
        "a\r\nb",
        "1,2\n3,4\n",
        '\n",\n,"',
        "long\n" * 40,
    ]
    buffer.write("a,b\n")
    for _ in range(150):
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])).writerow(
            rng.choices(fields, k=2)
        )
        buffer.write(rng.choice(["", "", "5'10\",stray quote\n"]))
    content = buffer.getvalue().rstrip("\r\n").encode()

    records_df, pieces_df = parse_files_in_pieces(
        spark, tmp_path, [content, content], piece_bytes
    )
    expected = [
        (file_id, a or None, b or None)
        for file_id in (0, 1)
        for a, b in parse_csv_records(content)[1:]
    ]
    assert to_multiset(records_df, "file", "a", "b") == to_multiset(expected)
    assert pieces_df.filter(f"`end` - start > {piece_bytes + 500}").isEmpty()


@pytest.mark.parametrize("piece_bytes", [1, 6, 1000])
def test_split_read_matches_whole_file_read_for_random_quotes_and_line_endings(
    spark, tmp_path, piece_bytes
):
    rng = Random(piece_bytes)
    headers = ["a,b\n", '\ufeff\r\n"a",b\r\n', '\ufeff"x\ny",a\n']
    tokens = ['"', '"', '""', ",", ',"', "\n", '\n"', '"\n', "\r\n", "\r", "x"]
    contents = [
        (rng.choice(headers) + "".join(rng.choices(tokens, k=18))).encode()
        for _ in range(150)
    ]
    whole_file_df = parse_csv_cells(
        create_local_df(spark, enumerate(contents), "file int, file_bytes binary"),
        TWO_COLUMN_POLICY,
    )
    assert to_multiset(
        parse_files_in_pieces(spark, tmp_path, contents, piece_bytes)[0]
    ) == to_multiset(whole_file_df)


@pytest.mark.parametrize("piece_bytes", [4, 1000])
def test_unclosed_quote_affects_only_its_own_record(spark, tmp_path, piece_bytes):
    source = deliver(
        tmp_path, {"a.csv": b'a,b\r\n1,"cut\r\n2,x\r\n3,"a\r\nb"\r\n4,"never\r\n5,y'}
    )
    records_df = read_csv_file(spark, f"{source}/a.csv", TWO_COLUMN_POLICY, piece_bytes)
    expected = [("1", '"cut', True), ("2", "x", False), ("3", "a\r\nb", False)]
    expected += [("4", '"never', True), ("5", "y", False)]
    assert to_multiset(records_df, "a", "b", "_broken_quotes") == to_multiset(expected)


def test_unreadable_file_is_reported_without_affecting_other_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_bytes, "MAX_RECORD_BYTES", 100)
    contents = [
        b"a,b\n1,2\n",
        b"",
        b"a,b\r1,2\r",
        b"a,b\n" + b"1,2\n" * 9 + b"\xff",
        b'a,b\n"' + b"x\n" * 99 + b'",2',
    ]
    records_df, pieces_df = parse_files_in_pieces(spark, tmp_path, contents, 8)
    expected_faults = [
        None,
        "no_header",
        "cr_line_ends",
        "unreadable",
        "record_too_long",
    ]
    assert set(to_multiset(pieces_df, "file", "fault")) == set(
        enumerate(expected_faults)
    )
    assert to_multiset(records_df, "file", "a") == to_multiset([(0, "1")])
    with pytest.raises(CheckFailed, match="no_header"):
        read_csv_file(spark, str(tmp_path / "1.csv"), TWO_COLUMN_POLICY)


def test_large_csv_read_from_blocks_matches_python_csv_reader(spark, data_dir):
    blocks = sorted(
        tuple(row.values()) for row in table_rows(data_dir, "large_csv_blocks")
    )
    header, *records = parse_csv_records(b"".join(block for _, block in blocks)) or [[]]
    column_names = [HEADER_ALIASES.get(name.lower(), name.lower()) for name in header]
    expected = [
        (
            *[
                dict(zip(column_names, fields)).get(column) or None
                for column in LARGE_SENDER_POLICY.columns
            ],
            len(fields) != len(column_names),
        )
        for fields in records
    ]
    assert to_multiset(read_large_csv_file(spark, data_dir)) == to_multiset(expected)


def test_large_file_partition_count_is_a_multiple_of_core_count(spark, tmp_path):
    source = deliver(tmp_path, {"any.csv": b"a,b\n1,2\n"})
    pieces_df = plan_pieces(
        create_local_df(spark, [(f"file:{source}/any.csv",)], "source_path string")
    )
    num_cores = spark.sparkContext.defaultParallelism
    assert (
        load_pieces(
            pieces_df, (num_cores + 1) * csv_pieces.MAX_TASK_BYTES
        ).rdd.getNumPartitions()
        == 2 * num_cores
    )


def test_curates_large_and_small_files_without_caching_file_bytes(
    spark, data_dirs, monkeypatch
):
    cached_columns = set()

    def cache_spy(df):
        cached_columns.update(df.columns)
        return cached(df)

    monkeypatch.setattr(site_files, "cached", cache_spy)
    counts_df = site_files.curate_undeclared_columns(spark, data_dirs["sample"])
    assert ("medications", "instructions") in to_multiset(
        counts_df.filter("filled_cells > 0"), "table_name", "column_name"
    )
    assert cached_columns and "file_bytes" not in cached_columns
