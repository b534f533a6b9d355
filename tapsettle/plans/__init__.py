"""Pipelines (the public jobs) and the named queries over an input folder."""
