"""Test helpers for comparing results and building small source tables."""
