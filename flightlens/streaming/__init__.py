"""Jobs that update tables incrementally as flights arrive and restart without losing or duplicating rows."""
