"""Ingestion of raw deliveries and JSON dumps into the tweets and users tables."""
