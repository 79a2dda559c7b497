"""Fixtures shared by all tests."""

from tests.support.fixtures import awkward_dir, empty_dir, sample_dir, scratch, spark

__all__ = ["awkward_dir", "empty_dir", "sample_dir", "scratch", "spark"]
