"""Business plans: the star schema, rollups, reports, marts, checks and exports."""
