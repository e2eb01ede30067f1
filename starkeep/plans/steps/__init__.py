"""Individual load steps that can be run in isolation to inspect intermediate results."""
