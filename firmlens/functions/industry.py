"""Industry classification from standard industrial classification codes.

``INDUSTRY12_RANGES`` is the twelve-industry scheme: each label with its
inclusive code ranges.  Codes covered by no range map to ``OTHER``; a missing
code stays missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlens.functions.util import col_of

# Twelve-industry classification: label -> inclusive SIC code ranges.
INDUSTRY12_RANGES: dict[str, list[tuple[int, int]]] = {
    "NODUR": [(100, 999), (2000, 2399), (2700, 2749), (2770, 2799), (3100, 3199), (3940, 3989)],
    "DURBL": [(2500, 2519), (2590, 2599), (3630, 3659), (3710, 3711), (3714, 3714),
              (3716, 3716), (3750, 3751), (3792, 3792), (3900, 3939), (3990, 3999)],
    "MANUF": [(2520, 2589), (2600, 2699), (2750, 2769), (3000, 3099), (3200, 3569),
              (3580, 3629), (3700, 3709), (3712, 3713), (3715, 3715), (3717, 3749),
              (3752, 3791), (3793, 3799), (3830, 3839), (3860, 3899)],
    "ENRGY": [(1200, 1399), (2900, 2999)],
    "CHEMS": [(2800, 2829), (2840, 2899)],
    "BUSEQ": [(3570, 3579), (3660, 3692), (3694, 3699), (3810, 3829), (7370, 7379)],
    "TELCM": [(4800, 4899)],
    "UTILS": [(4900, 4949)],
    "SHOPS": [(5000, 5999), (7200, 7299), (7600, 7699)],
    "HLTH": [(2830, 2839), (3693, 3693), (3840, 3859), (8000, 8099)],
    "MONEY": [(6000, 6999)],
}
INDUSTRY12_OTHER = "OTHER"


def in_ranges(code, ranges) -> Column:
    """True when an integer code lies in any of the inclusive ranges."""
    c = col_of(code)
    cond = None
    for lo, hi in ranges:
        term = (c == lo) if lo == hi else c.between(lo, hi)
        cond = term if cond is None else (cond | term)
    return cond


def classify_ranges(code, table: dict, other: str | None) -> Column:
    """Label a code from ``{label: [(lo, hi), ...]}``; ``other`` for codes in
    no range, null for a null code.  A pure expression: no join needed."""
    c = col_of(code)
    expr = None
    for label, ranges in table.items():
        cond = in_ranges(c, ranges)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(other)))


def industry12(code) -> Column:
    """Twelve-industry label of a SIC code (``OTHER`` if unlisted)."""
    return classify_ranges(code, INDUSTRY12_RANGES, INDUSTRY12_OTHER)
