"""Streaming jobs whose output is independent of arrival order, batch boundaries and restarts."""
