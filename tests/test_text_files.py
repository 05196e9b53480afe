"""Tests for reading CSV files across multiple input splits. The malformed lines are synthetic."""

import gzip
import random
import re
from pathlib import Path

import pytest
from starloom.plans.ingest import import_ratings, ingest_ratings
from starloom.sources.delivered import load_ratings
from starloom.sources.store import VersionedStore
from tests.support import (
    assert_same_rows,
    make_line_rows,
    collect_rows,
    session_setting,
)
from tests.test_query_plans import get_executed_plan
from tests.test_sources import HEADER, write_files

REJECT_REASON_BY_LINE = {
    "": "blank",
    "1;2;3;4": "field_count",
    "1,x,3,4": "bad_value",
    "1,2,9,4\r": "off_scale",
}


@pytest.fixture(scope="module")
def files():
    """Return lines by file ID. Files start with a header, a valid line or an invalid line, and invalid lines repeat."""
    rng = random.Random(3)

    def make_lines(size):
        return [
            (
                rng.choice([*REJECT_REASON_BY_LINE, HEADER])
                if rng.random() < 0.02
                else f"{n},7,3.5,9"
            )
            for n in range(size)
        ]

    return {
        1: [HEADER, *make_lines(4_000), "x"],
        2: make_lines(3_000),
        3: ["1;2;3;4", *make_lines(900)],
        4: [HEADER],
        5: ["1,2,9,4\r"],
    }


@pytest.fixture
def source(spark, tmp_path, files):
    """Write the files (one gzipped) and yield their folder, with Spark configured to create many input splits."""
    folder = write_files(
        tmp_path / "in",
        **{str(n): "\n".join([*lines, ""]) for n, lines in files.items() if n != 3},
    )
    Path(folder, "3.csv.gz").write_bytes(
        gzip.compress("\n".join([*files[3], ""]).encode())
    )
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "9000"),
        session_setting(spark, "spark.sql.files.openCostInBytes", "0"),
    ):
        yield folder


def test_import_assigns_line_numbers_only_to_invalid_lines(
    spark, files, source, output, scratch_sizes
):
    reasons = REJECT_REASON_BY_LINE | {"x": "field_count"}
    report_df = import_ratings(spark, source, output)
    store = VersionedStore(spark, output)
    invalid_rows = [
        (*row, reasons[row[2]]) for row in make_line_rows(files) if row[2] in reasons
    ]
    valid_rows = [row for row in make_line_rows(files) if row[2].endswith(",3.5,9")]
    assert_same_rows(collect_rows(store.read("quarantine").drop("file")), invalid_rows)
    assert_same_rows(
        collect_rows(store.read("ratings")),
        [(int(line.split(",")[0]), 7, 3.5, 9) for _, _, line in valid_rows],
    )
    for row in report_df.collect():
        counts = (
            sum(line[0] == row.file_id for line in lines)
            for lines in (valid_rows, invalid_rows)
        )
        assert (row.n_headers, row.n_good, row.n_bad) == (
            files[row.file_id].count(HEADER),
            *counts,
        )
        assert Path(row.file).name.startswith(f"{row.file_id}.csv")
    assert report_df.count() == len(files) and max(scratch_sizes) < 2 * len(
        invalid_rows
    )


def test_valid_rows_are_read_without_shuffle_join_or_materialization(
    spark, files, source, scratch_sizes
):
    ratings = load_ratings(spark, source)
    assert not re.search("Exchange|Join|monotonically", get_executed_plan(ratings.good))
    n_lines = sum(line != HEADER for lines in files.values() for line in lines)
    assert ratings.good.count() + sum(ratings.left_out().values()) == n_lines
    assert scratch_sizes == []


def test_line_numbering_does_not_materialize_lines(
    spark, files, source, output, scratch_sizes
):
    loaded_df = ingest_ratings(spark, source, output).select(
        "file_id", "line_no", "user_id"
    )
    valid_rows = [
        (file_id, line_no, line)
        for file_id, line_no, line in make_line_rows(files)
        if line_no > 1 and line.endswith(",3.5,9")
    ]
    assert_same_rows(
        collect_rows(loaded_df),
        [
            (file_id, line_no, int(line.split(",")[0]))
            for file_id, line_no, line in valid_rows
        ],
    )
    assert max(scratch_sizes) < 30
