"""User interaction graph: pair tables, scores, per-user documents and contact search."""
