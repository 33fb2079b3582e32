"""Tests for the operators and jobs."""
