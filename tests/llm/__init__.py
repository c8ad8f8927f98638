"""Tests for the corpus operators. All texts, insults, URLs and archives used here are synthetic."""
