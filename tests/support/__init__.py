"""Test helpers: table builders, result comparison and brute-force reference implementations."""
