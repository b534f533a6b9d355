"""DataFrame-to-DataFrame operators of settlement, audit, reporting and checks."""
