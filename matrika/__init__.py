"""Spark jobs for a coded women's health survey.

The package loads delivered survey files, ties each to its state, parses the
answer text, and computes the survey's distributions and means per state,
per district, per area or across all states, together with data-quality
checks, delivery bookkeeping, estimates and models. Every job is a lazy
DataFrame plan over Spark's own expressions.
"""

__version__ = "0.1.0"
