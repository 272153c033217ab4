"""Prediction, recommendation and other machine learning models."""

from datetime import date

# By default, models train on data before this date and predict the week starting on it.
CUTOFF_DATE = date(2024, 3, 25)
