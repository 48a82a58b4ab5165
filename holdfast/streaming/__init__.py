"""Structured Streaming jobs: live scoring, alerts, dashboards and their monitoring."""
