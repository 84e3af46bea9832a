"""Readers for catalogues, ratings and click logs, batch and streaming."""
