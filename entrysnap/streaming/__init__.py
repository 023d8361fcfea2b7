"""Structured Streaming: the relay and monitoring streams over the topic."""
