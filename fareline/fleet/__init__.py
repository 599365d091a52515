"""Fleet planning: demand by location and time, cab supply and rebalancing."""
