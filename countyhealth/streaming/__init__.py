"""Incremental jobs: keep tables current as bundle files and indicator releases arrive."""
