"""Business reports over the clean trips."""
