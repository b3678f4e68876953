"""Reports built on the models: NAV series, exposure, performance and master data."""
