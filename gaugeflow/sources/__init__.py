"""Data sources and sinks: tables, GeoJSON, CSV and the web service."""
