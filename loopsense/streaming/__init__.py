"""Structured Streaming versions of the jobs: continuous, checkpointed, restart-safe."""
