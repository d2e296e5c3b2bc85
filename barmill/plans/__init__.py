"""Jobs that combine sources and operators, write their results and are safe to rerun."""
