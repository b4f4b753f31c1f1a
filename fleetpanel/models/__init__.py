"""Models that are fitted by Spark jobs and scored as column expressions."""
