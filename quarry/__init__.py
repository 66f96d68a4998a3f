"""quarry: calendar activity reports, near-duplicate text detection and V-optimal histograms,
written as Spark DataFrame jobs."""

__version__ = "0.1.0"
