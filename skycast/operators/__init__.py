"""DataFrame operators over the daily table and the tables derived from it."""
