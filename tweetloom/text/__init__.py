"""Censoring, impact scores and word statistics for English tweets."""
