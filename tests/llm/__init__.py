"""Tests for the corpus operators. All texts, emails, insults and credentials in them are synthetic."""
