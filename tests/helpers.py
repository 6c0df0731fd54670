"""Comparison of a Spark result with an expected pandas frame, ignoring row order."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _naive_utc(df: pd.DataFrame) -> pd.DataFrame:
    """Time-zone-aware timestamps as naive UTC (Spark returns session-zone UTC values naive); arrays as tuples."""
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: _as_tuple(v) if isinstance(v, (list, tuple, np.ndarray)) else v)
    return out


def _as_tuple(values) -> tuple:
    """Array cell as a tuple of floats with None for missing elements (null or NaN)."""
    out = []
    for x in list(values):
        if x is None or x is np.ma.masked or (isinstance(x, float) and np.isnan(x)):
            out.append(None)
        elif isinstance(x, (bool, np.bool_)):
            out.append(bool(x))
        elif isinstance(x, (int, float, np.integer, np.floating)):
            out.append(float(x))
        else:
            out.append(x)
    return tuple(out)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-6) -> None:
    got, want = _naive_utc(got), _naive_utc(want)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    key = [c for c in cols if not pd.api.types.is_float_dtype(got[c])]
    floats = [c for c in cols if c not in key]

    def ordered(df: pd.DataFrame) -> pd.DataFrame:
        # Keys first, then rounded floats, so rows with equal keys line up too.
        tmp = df.copy()
        sort_cols = []
        for c in key + floats:
            name = f"__{c}"
            tmp[name] = tmp[c].astype(float).round(6) if c in floats else tmp[c].astype(str)
            sort_cols.append(name)
        return tmp.sort_values(sort_cols, kind="stable").reset_index(drop=True)[cols]

    g, w = ordered(got), ordered(want)
    for c in cols:
        if pd.api.types.is_float_dtype(g[c]) or pd.api.types.is_float_dtype(w[c]):
            x, y = g[c].astype(float).to_numpy(), w[c].astype(float).to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = g[c].astype(str).to_numpy() == w[c].astype(str).to_numpy()
        assert ok.all(), f"column {c}: {(~ok).sum()} rows differ, first {g.loc[~ok].head(3).to_dict('records')}"
