"""DataFrame-to-DataFrame operators of the mining and labelling jobs."""
