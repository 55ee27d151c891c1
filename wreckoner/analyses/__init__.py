"""The ten standard crash analyses, their stricter variants, and related lookup queries."""
