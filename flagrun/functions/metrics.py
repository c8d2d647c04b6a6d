"""Ratio and rounding expressions, and the metric tables the reports are built from.

Per-match and batch figures are rounded like the published CSVs: scale,
round half to even, unscale (``rint(x * 100) / 100``).  Career figures are not
rounded.  A zero denominator always gives 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``num / den * scale`` as a double, 0 when undefined."""
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    if scale != 1.0:
        q = q * F.lit(float(scale))
    return F.coalesce(q, F.lit(0.0))


def r2(x: Column) -> Column:
    """Round to two decimals, half to even, without a negative zero."""
    return F.rint(x * 100.0) / 100.0 + F.lit(0.0)


def r1(x: Column) -> Column:
    """Round to one decimal, half to even, without a negative zero."""
    return F.rint(x * 10.0) / 10.0 + F.lit(0.0)


def rounded_ratio(num: str, den: str, scale: float = 1.0) -> Column:
    return r2(ratio(num, den, scale))


def tenths(minutes: Column | str) -> Column:
    """Minutes (one decimal) as an exact count of tenths, for order-free sums."""
    return F.rint(_col(minutes) * 10.0).cast("bigint")


def sum_minutes(minutes: Column | str) -> Column:
    """Sum of one-decimal minutes, exact whatever the order of summation."""
    return F.sum(tenths(minutes)) / 10.0


# Box-score ratios of one match: (output, numerator, denominator, scale).
BOX_RATIOS = [
    ("kd", "tags", "pops", 1.0),
    ("pup_pct", "pups", "pups_available", 100.0),
    ("score_pct", "captures", "grabs", 100.0),
    ("hold_per_grab", "hold", "grabs", 1.0),
    ("prevent_per_return", "prevent", "returns", 1.0),
    ("prevent_per_hold_against", "prevent", "hold_against", 1.0),
]

# Possession percentages of one match.
ADVANCED_RATIOS = [
    ("flaccid_pct", "flaccids", "grabs", 100.0),
    ("chain_pct", "good_handoffs", "handoffs", 100.0),
    ("qr_pct", "quick_returns", "returns", 100.0),
    ("rib_pct", "returns_in_base", "returns", 100.0),
]

# Totals shown in career and per-map reports, in report order.
REPORT_TOTALS = ["captures", "grabs", "hold", "drops", "pops", "returns", "tags", "prevent",
                 "pups", "pups_available", "block", "button", "support", "hold_against",
                 "long_holds", "flaccids", "handoffs", "good_handoffs",
                 "captures_off_handoffs", "quick_returns", "key_returns", "returns_in_base",
                 "ndpops", "nrtags", "kf", "cd"]

# Career ratios (unrounded, fractions): (output, numerator, denominator).
CAREER_RATIOS = [
    ("cd_per_min", "cd", "minutes"),
    ("caps_per_min", "captures", "minutes"),
    ("grabs_per_min", "grabs", "minutes"),
    ("hold_per_min", "hold", "minutes"),
    ("drops_per_min", "drops", "minutes"),
    ("pops_per_min", "pops", "minutes"),
    ("returns_per_min", "returns", "minutes"),
    ("tags_per_min", "tags", "minutes"),
    ("prevent_per_min", "prevent", "minutes"),
    ("pups_per_min", "pups", "minutes"),
    ("win_pct", "wins", "games"),
    ("pup_pct", "pups", "pups_available"),
    ("score_pct", "captures", "grabs"),
    ("flaccid_pct", "flaccids", "grabs"),
    ("chain_pct", "good_handoffs", "handoffs"),
    ("qr_pct", "quick_returns", "returns"),
    ("rib_pct", "returns_in_base", "returns"),
    ("kd", "tags", "pops"),
    ("hold_per_grab", "hold", "grabs"),
    ("prevent_per_return", "prevent", "returns"),
    ("prevent_per_hold_against", "prevent", "hold_against"),
]

# Per-minute rates of a batch, rounded: totals divided by minutes.
BATCH_RATE_TOTALS = ["cd", "captures", "grabs", "hold", "drops", "pops", "returns", "tags",
                     "prevent", "pups"]


def per_8_minutes(total: str, minutes: str = "minutes") -> Column:
    """A career total scaled to an eight-minute game; 0 with no minutes."""
    return ratio(total, F.col(minutes) / 8.0)


def add_ratios(df: DataFrame, specs: Iterable[tuple], rounded: bool = False) -> DataFrame:
    """Add one ratio column per ``(name, numerator, denominator[, scale])`` spec."""
    cols = {}
    for spec in specs:
        name, num, den = spec[:3]
        scale = spec[3] if len(spec) > 3 else 1.0
        q = ratio(num, den, scale)
        cols[name] = r2(q) if rounded else q
    return df.withColumns(cols)


def custom_ratios(df: DataFrame, specs: Mapping[str, tuple[str, str]] | DataFrame,
                  rounded: bool = False) -> DataFrame:
    """Add user-defined ratios ``label -> (numerator, denominator)``.

    ``specs`` may be a mapping or a small DataFrame of ``label, numerator,
    denominator`` rows (a handful of rows naming columns, read once).  Every
    label becomes one column expression, so all of them are computed in a
    single projection.
    """
    if isinstance(specs, DataFrame):
        rows = specs.select("label", "numerator", "denominator").collect()
        specs = {r["label"]: (r["numerator"], r["denominator"]) for r in rows}
    missing = {c for pair in specs.values() for c in pair} - set(df.columns)
    if missing:
        raise ValueError(f"unknown columns in ratio specs: {sorted(missing)}")
    return add_ratios(df, [(label, n, d) for label, (n, d) in specs.items()], rounded)
