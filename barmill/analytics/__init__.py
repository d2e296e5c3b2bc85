"""Price, risk and market analysis over the stored bars."""
