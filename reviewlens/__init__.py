"""Sentiment enrichment of review tables and scoring-request streams on Spark."""

__version__ = "0.1.0"
