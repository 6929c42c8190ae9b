"""Readers, parsers and writers for the landed inputs and published reports."""
