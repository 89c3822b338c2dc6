"""Sinks: topics, lake, hot store, alert history."""
