"""Builders of small lab tables for the tests."""

import datetime as dt

T1 = dt.datetime(2024, 3, 5, 7, 40)
T2 = dt.datetime(2024, 3, 5, 9, 15, 30, 120000)


def lab_row(result="1", test=None, battery=None, patient="P1", at=T1, lab="L1", order="1"):
    """One lab row with the ten columns; unset columns get plain values."""
    return (result, test, f"Lab {lab}", lab, "B", "T", at, order, patient, battery)




def physical_plan(df) -> str:
    """The physical plan as `explain()` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
