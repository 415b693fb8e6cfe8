"""Generic distributed operators, independent of the inventory's validation rules.

Each is designed for data skew: a single key, grid cell or set of duplicates may account for a large
share of the rows.
"""
