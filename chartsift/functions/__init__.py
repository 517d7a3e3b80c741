"""Column-level building blocks: cleaning, matching and tagging expressions."""
