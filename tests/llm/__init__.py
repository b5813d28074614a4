"""Tests for the corpus operators. All texts and personal data in them are synthetic."""
