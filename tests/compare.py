"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted(((k, norm(x, places)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in tuple(r)) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows, ref_rows, show: int = 5):
    a, b = Counter(spark_rows), Counter(ref_rows)
    if a != b:
        only_a = list((a - b).elements())[:show]
        only_b = list((b - a).elements())[:show]
        raise AssertionError(
            f"{len(spark_rows)} spark rows vs {len(ref_rows)} reference rows;\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
