"""Structured Streaming jobs: continuous book loads from the typed landing
and from landed pages, and hourly keyword counts with late rows set aside."""
