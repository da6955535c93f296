"""Hashtag analytics: usage by author, trends and co-occurrence."""
