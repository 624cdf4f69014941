"""Runnable jobs: each reads the landed tables of one folder, builds its plan
from the operators and returns (and where stated, writes) its result."""
