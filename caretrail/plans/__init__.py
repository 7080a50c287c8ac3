"""Multi-step batch jobs that publish their output tables to a store."""
