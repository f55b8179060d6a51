"""Structured Streaming jobs that keep the fleet tables current from landed envelopes."""
