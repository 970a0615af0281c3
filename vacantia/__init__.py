"""Clean, curate and analyse job-posting exports with Spark."""

__version__ = "0.1.0"
