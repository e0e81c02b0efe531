"""Row-by-row comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _row_keys(df: pd.DataFrame) -> pd.Series:
    return df.apply(lambda r: tuple("" if v is None else str(v) for v in r), axis=1)


def frames_match(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-9) -> list[str]:
    """Compare two frames regardless of row order; return a list of differences."""
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    cols = list(got.columns)
    g = got.astype(object).map(_norm) if hasattr(got, "map") else got
    w = want.astype(object).map(_norm) if hasattr(want, "map") else want
    exact = [c for c in cols if not any(isinstance(v, float) for v in w[c].tolist() + g[c].tolist())] or cols
    g = g.assign(_k=_row_keys(g[exact])).sort_values("_k").reset_index(drop=True)
    w = w.assign(_k=_row_keys(w[exact])).sort_values("_k").reset_index(drop=True)
    for i in range(min(len(g), len(w))):
        for c in cols:
            a, b = g.at[i, c], w.at[i, c]
            if a is None and b is None:
                continue
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None or abs(float(a) - float(b)) > tol * max(1.0, abs(float(b))):
                    problems.append(f"row {i} col {c}: {a!r} vs {b!r} ({g.at[i, '_k']})")
            elif str(a) != str(b):
                problems.append(f"row {i} col {c}: {a!r} vs {b!r} ({g.at[i, '_k']})")
            if len(problems) > 10:
                return problems
    return problems
