"""Jobs: operators wired into runnable queries over a data folder."""
