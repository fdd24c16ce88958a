"""Readers and writers: tables, monthly trip files, CSV, GeoJSON and JSON feeds."""
