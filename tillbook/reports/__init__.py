"""Business reports as DataFrame transformations; `queries` runs them on a data directory."""
