"""The stored price tables and the loads that maintain them."""
