"""Readers with fixed schemas for every input of the mining and labelling jobs."""
