"""Validation rules for the road inventory. Each check takes full tables and returns violations."""
