"""Configuration-driven batch reports that write one CSV result per analysis."""
