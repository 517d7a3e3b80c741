"""Whole-build plans: the feature build, its outputs and its entry points."""
