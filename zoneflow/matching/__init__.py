"""Entity resolution for places and homes that an exact lookup cannot match."""
