"""Shared utilities for corpus operators: document keys, word tokenization, Python tasks and sharded file I/O."""
