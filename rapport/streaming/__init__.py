"""Structured Streaming jobs over the visit log, the listings and the profile change feed."""
