"""Table builds, reports, checks and layer jobs composed from the operators."""
