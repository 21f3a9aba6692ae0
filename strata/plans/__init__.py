"""Specs, loaders, marts, quality reports and end-to-end jobs."""
