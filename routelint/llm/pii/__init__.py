"""Detect personally identifiable information (PII) using weak supervision.

``kinds`` defines candidate span patterns and three labeling functions that vote on each candidate.
``label_model`` learns from those votes which candidates to accept, and ``spans`` applies both to a
corpus in plain Spark SQL.
"""

from routelint.llm.pii.kinds import BASE_KINDS
from routelint.llm.pii.spans import find_personal_data

__all__ = ["BASE_KINDS", "find_personal_data"]
