"""Batch jobs from an input location to an output location. All can be rerun after a failure."""
