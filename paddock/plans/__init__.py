"""Jobs: loads, presentation tables, analyses, audits and whole-layer runs."""
