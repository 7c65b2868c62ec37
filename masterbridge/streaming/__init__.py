"""The feed as a stream: current security master and hourly load counts."""
