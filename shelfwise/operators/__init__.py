"""Table-level building blocks: cleaning rules, enrichment, ranking and basket mining."""
