"""Readers and writers for typed tables, CSV corpora, component tables, reports and versions."""
