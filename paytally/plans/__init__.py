"""Settlement orchestration: run parameters and the order of pipeline steps."""
