"""Tests for corpus preparation. All texts, chats and pages built here are synthetic."""
