"""Tests for reading source files and archives. The malformed lines and corrupt ZIP files are synthetic."""

import gzip
import warnings
from pathlib import Path

import pytest
from starloom.plans.ingest import ingest_catalogue, ingest_profiles, ingest_ratings
from starloom.sources.delivered import load_ratings, read_lines
from starloom.sources.store import VersionedStore
from tests.support import (
    assert_same_rows,
    collect_rows,
    session_setting,
    write_tables,
    make_zip,
)

HEADER = "userId,movieId,rating,timestamp"
EXPORT_ZIP = make_zip(
    ("export/", ""),
    (
        "export/ratings.csv",
        f'\ufeff{HEADER}\r\n1,2,3.5,4\r\n"1",2,3.5,4\r\n\r\n1,2,9,4\r\n1,2,3,4\r',
    ),
    ("export/movies.csv", 'movieId,title,genres\n1,"Lamp, The",\n2,Lamp, The,Drama\n'),
    ("export/links.csv", "movieId,imdbId,tmdbId\n1,0012,\n2,,3\n"),
    ("export/tags.csv", ""),
    ("export/my-tags.csv", b"a\xff\n"),
)
CORRUPT_ZIP = make_zip(
    ("ratings.csv", f"{HEADER}\n1,2,3,4\n"), ("notes.txt", "sound")
).replace(b"sound", b"hound")


def write_files(folder, **files):
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def write_archive_table(folder, contents):
    rows = [
        (archive_id, f"{archive_id}.zip", content)
        for archive_id, content in contents.items()
    ]
    return f"{write_tables(folder, {'archives': rows})}/archives.parquet"


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 3000)]
    source = write_files(tmp_path / "in", b="\n".join(lines), a="only\r\n\n")
    (tmp_path / "in" / "c.csv.gz").write_bytes(gzip.compress(b"packed\n"))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        actual = collect_rows(read_lines(spark, source).drop("file"))
    expected = [(1, 1, "only\r"), (1, 2, ""), (3, 1, "packed")]
    assert_same_rows(
        actual, expected + [(2, line_no, line) for line_no, line in enumerate(lines, 1)]
    )


def test_lines_after_the_first_are_loaded_or_quarantined_with_reason(
    spark, tmp_path, output
):
    reason_by_line = {
        "": "blank",
        HEADER: "header",
        "1,2,3": "field_count",
        "1,,3,9": "bad_value",
        "1,2,6,9": "off_scale",
    }
    source = write_files(
        tmp_path / "in",
        a="\n".join([HEADER, "1,2,3.5,9\r", *reason_by_line]),
        b="5,5,5,5\n6,6,1,6",
    )
    loaded_df = ingest_ratings(spark, source, output)
    assert_same_rows(
        collect_rows(loaded_df), [(1, 2, 1, 2, 3.5, 9), (2, 2, 6, 6, 1.0, 6)]
    )
    quarantine_df = VersionedStore(spark, output).read("quarantine")
    assert_same_rows(
        collect_rows(quarantine_df.drop("file")),
        [(1, line_no, *item) for line_no, item in enumerate(reason_by_line.items(), 3)],
    )
    assert all(row.file.endswith("/a.csv") for row in quarantine_df.collect())


@pytest.mark.parametrize("job", [ingest_ratings, ingest_profiles, ingest_catalogue])
def test_strict_mode_fails_before_writing(spark, tmp_path, output, job):
    source = write_files(tmp_path / "in", a="header\n1;2;3\n")
    with pytest.raises(ValueError, match="'line_no': 2, 'line': '1;2;3'"):
        job(spark, source, output, strict=True)
    assert not Path(output).exists()


def test_training_input_drops_all_headers_and_ignores_timestamps(spark, tmp_path):
    concatenated = f"\ufeff{HEADER}\r\n1,2,3\r\n{HEADER}\n1,2,4,x,y\n1,2"
    source = write_files(tmp_path / "in", a=concatenated, b="7,8,5,1")
    ratings = load_ratings(spark, source)
    valid_df = ratings.good.select("user_id", "movie_id", "rating")
    assert_same_rows(collect_rows(valid_df), [(1, 2, 3.0), (1, 2, 4.0), (7, 8, 5.0)])
    assert ratings.left_out() == {"field_count": 1}


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load_ratings(spark, str(tmp_path / "nowhere"))
