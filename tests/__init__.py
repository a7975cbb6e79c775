"""Tests for the fieldtrace library."""
