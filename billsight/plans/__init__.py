"""Named report jobs over a data folder, with their usual parameters."""
