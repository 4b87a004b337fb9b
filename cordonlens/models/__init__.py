"""Generic DataFrame estimators with no trip or toll logic. The operators supply their inputs."""
