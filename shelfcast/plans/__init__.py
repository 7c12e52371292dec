"""Composed jobs: the forecasting pipeline and the feed jobs, as functions of (spark, folder)."""
