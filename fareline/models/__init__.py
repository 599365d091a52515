"""Forecasts and fitted models. Each learns from aggregates of all trips and predicts with native expressions."""
