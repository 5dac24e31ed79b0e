"""Jobs and reports, each a function of a session and the folder holding the tables."""
