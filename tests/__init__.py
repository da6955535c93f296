"""Tests for the tweetloom library."""
