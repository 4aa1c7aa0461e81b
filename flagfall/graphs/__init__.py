"""Graph algorithms over zones and trips."""
