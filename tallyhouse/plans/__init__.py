"""Load plans: jobs that build, update and repair the warehouse."""
