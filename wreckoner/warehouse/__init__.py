"""Tables derived from the raw reports and kept up to date as late rows and supplements arrive."""
