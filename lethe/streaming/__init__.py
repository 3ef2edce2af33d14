"""Anonymization of data as it lands, with Structured Streaming."""
