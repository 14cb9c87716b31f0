"""Order-insensitive comparison of result rows."""

import datetime
import math


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def assert_same(spark_rows, other_rows):
    a, b = rows_of(spark_rows), rows_of(other_rows)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n{x}\n{y}"
