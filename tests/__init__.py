"""Tests for moodtape."""
