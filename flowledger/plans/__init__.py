"""Model definitions and orchestration for the flow warehouse."""
