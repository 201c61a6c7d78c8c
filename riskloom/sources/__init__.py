"""Readers and writers: input tables, CSV, parameters, models, logs and keyed tables."""
