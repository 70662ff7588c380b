"""Helpers for order-insensitive comparison of results with expected rows."""

import math


def collect_rows(result):
    """Collect a DataFrame or an Arrow table into a list of tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    return repr([str(value) for value in row if not isinstance(value, float)])


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected):
    """Assert that both sides contain the same multiset of rows, comparing floats with a tolerance."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_model(models, name, data, rows):
    """Validate a query's rows with its invariant check if one exists, otherwise against its brute-force model."""
    if hasattr(models, f"check_{name}"):
        getattr(models, f"check_{name}")(data, rows)
    else:
        assert_same_rows(rows, getattr(models, name)(data))
