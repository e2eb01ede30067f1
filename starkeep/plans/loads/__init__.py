"""Load the star schema: full rebuilds, incremental loads, corrections and reconciliation."""
