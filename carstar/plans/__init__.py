"""Multi-step plans: versioned storage, the warehouse load, run log, incremental loads."""
