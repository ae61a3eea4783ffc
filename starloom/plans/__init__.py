"""Load plans: the jobs that load the warehouse, their execution order, and which outputs are published together."""
