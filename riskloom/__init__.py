"""Explainable, cross-validated credit-risk models built from relational tables on Spark."""

__version__ = "0.1.0"
