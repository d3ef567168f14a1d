"""Multi-step plans that combine operators into whole loads and write their results."""
