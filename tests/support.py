"""Test data builders, assertion helpers and brute-force reference implementations."""

import io
import zipfile
from collections import defaultdict
from contextlib import contextmanager
from functools import partial
from hashlib import md5
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.expected import load_expected_sql
from starloom.functions.ridge import random_vectors
from starloom.operators.model import FactorModel
from starloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<double>": pa.list_(pa.float64()),
}


@contextmanager
def session_setting(spark, key, value):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def write_table(path, table, rows):
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet and return its path. Tables missing from ``tables`` are empty."""
    for table in SCHEMAS:
        write_table(Path(data_dir) / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_line_rows(files):
    """Build ``(file_id, line_no, line)`` rows from ``{file_id: [line, ...]}``."""
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_zip(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_STORED) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that the rows are equal in any order, comparing floats within ``tolerance``."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx = partial(pytest.approx, abs=tolerance, nan_ok=True)
            assert list(actual_row) == [
                approx(value) if isinstance(value, float) else value
                for value in expected_row
            ]


def assert_matches_sql(df, data_dir, job):
    expected = run_sql(data_dir, load_expected_sql()[job])
    assert df.columns == expected.column_names
    assert_same_rows(
        collect_rows(df), [tuple(row.values()) for row in expected.to_pylist()]
    )


def is_valid_rating(rating):
    return rating is not None and 0.5 <= rating <= 5


def filter_valid_ratings(rows):
    """Return ``(user, movie, rating)`` for each ``ratings`` or ``profiles`` row with a valid rating."""
    triples = (row[2:] if len(row) == 5 else row[:3] for row in rows)
    return [triple for triple in triples if is_valid_rating(triple[2])]


def bucket(user, movie, seed=0):
    return int(md5(f"{seed}:{user}:{movie}".encode()).hexdigest()[:8], 16) % 10


def solve_least_squares(ratings, fixed_factors, reg=0.1):
    """Solve a ridge regression for each entity in the ``(entity_id, other_id, rating)`` rows.

    Rows whose ``other_id`` has no vector in ``fixed_factors`` are skipped.
    """
    grouped = defaultdict(list)
    for entity_id, other_id, rating in ratings:
        if other_id in fixed_factors:
            grouped[entity_id].append((fixed_factors[other_id], rating))
    vectors = {}
    for entity_id, rows in grouped.items():
        design, target = map(np.array, zip(*rows))
        penalty = reg * len(rows) * np.eye(design.shape[1])
        vectors[entity_id] = np.linalg.solve(
            design.T @ design + penalty, design.T @ target
        )
    return vectors


def swap_user_and_movie(ratings):
    return [(movie, user, rating) for user, movie, rating in ratings]


def reference_als(ratings, settings):
    """Return user and movie factors from plain ALS, using the same random initialisation as starloom."""
    user_ids = np.array(sorted({user for user, _, _ in ratings}))
    user_factors = dict(
        zip(user_ids.tolist(), random_vectors(user_ids, settings.rank, settings.seed))
    )
    for _ in range(settings.iterations):
        movie_factors = solve_least_squares(
            swap_user_and_movie(ratings), user_factors, settings.reg_param
        )
        user_factors = solve_least_squares(ratings, movie_factors, settings.reg_param)
    return user_factors, movie_factors


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def top(vector, candidates, k, decimals=12):
    """Return ``(position, id, score)`` for the top ``k`` candidates in ``{id: vector}``, ranked by dot product."""
    scores = {
        item: float(np.dot(vector, item_vector))
        for item, item_vector in candidates.items()
    }
    top_items = sorted(scores, key=lambda item: (-round(scores[item], decimals), item))[
        :k
    ]
    return [
        (position, item, scores[item]) for position, item in enumerate(top_items, 1)
    ]


def collect_vectors(df):
    return {key: np.array(features) for key, features in collect_rows(df)}


def load_vectors(spark, path):
    model = FactorModel.load(spark, path)
    return collect_vectors(model.users), collect_vectors(model.movies)


def assert_same_vectors(actual, expected, tolerance=1e-8):
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        np.testing.assert_allclose(actual[key], vector, atol=tolerance)
