"""DataFrame-to-DataFrame operators of the phenotyping job."""
