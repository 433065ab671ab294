"""Ingestion of raw files and radio reports into tables, enforcing their constraints."""
