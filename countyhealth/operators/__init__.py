"""DataFrame-to-DataFrame operators of the county health panel."""
