"""Retention model: evaluation metrics, feature preparation, forest, explanations and segments."""
