"""Tests of the parcelmart library."""
