"""Air quality models. Solvers use only fixed-size aggregates computed on the executors."""
