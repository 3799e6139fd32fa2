"""Layered batch analytics for ranked chart data on Spark."""
