"""Structured Streaming: keep the line table, daily counts and reports current as deliveries land."""
