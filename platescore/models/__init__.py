"""Fitted models for rating adjustment, text classification, point estimation, recommendation and forecasting."""
