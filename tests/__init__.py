"""Tests for the vitalframe library."""
