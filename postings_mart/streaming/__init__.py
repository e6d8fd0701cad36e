"""Incremental jobs that process the files added since their last run."""
