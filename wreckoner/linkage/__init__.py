"""Record linkage across crashes by VIN, to detect staged claims and duplicate filings."""
