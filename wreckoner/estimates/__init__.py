"""Fast approximate aggregates using sketches. Only sketches are shuffled, never input rows."""
