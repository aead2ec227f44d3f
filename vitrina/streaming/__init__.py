"""Structured Streaming forms of the shop jobs; each final state equals its batch job."""
