"""Readers: stored tables, the upload manifest, CSV and XLSX decoders, and sinks."""
