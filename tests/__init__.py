"""Tests for parcelstar."""
