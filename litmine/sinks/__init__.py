"""Writers for stored stages and results; each has a matching reader."""
