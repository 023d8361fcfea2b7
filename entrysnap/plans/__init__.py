"""Jobs: each reads the tables of a data folder and returns its result
DataFrame. They take the folder and options as arguments and fix nothing
about where data lives."""
