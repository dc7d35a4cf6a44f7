from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def dict_rows(df):
    return [r.asDict() for r in df.collect()]


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("nan",)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("d", Decimal(v).normalize() if v != 0 else Decimal(0))
    return ("v", v)


def multiset(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(actual, expected):
    a, e = multiset(actual), multiset(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


def fragment_rows(xmls, file_name="s1_purchases_2025_04_29_000.xml"):
    """Export rows for hand-written fragments, one file, offsets in order."""
    ts = pd.Timestamp("2025-04-30 02:00:00", tz="UTC")
    return [(file_name, 100 * i, ts.to_pydatetime(), x) for i, x in enumerate(xmls)]


EXPORT_SCHEMA = "file_name string, file_offset bigint, loaded_at timestamp, xml string"


def read_rows(path):
    return pd.read_parquet(path).to_dict("records")
