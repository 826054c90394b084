"""Batch jobs that validate their input, run a plan, check the result and publish it.

Each job writes its tables to the given output folder and is safe to rerun at any point.
"""
