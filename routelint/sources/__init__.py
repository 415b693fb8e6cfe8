"""Readers for the inventory tables, and writers for results and intermediate tables."""
