"""Readers for the raw inputs: indicator releases, the crosswalk and patient bundles."""
