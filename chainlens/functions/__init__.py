"""Reusable column expressions: rounding rules, safe ratios, exact sums."""
