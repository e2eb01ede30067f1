"""Reports, summary tables and exports built from the star schema and source orders."""
