"""Whole jobs: training-set exports, restartable and incremental exports, request runs."""
