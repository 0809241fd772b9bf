"""Order generation from ranked signals and holdings, and the related risk reports."""
