"""Students, courses, enrolments and connection logs: generation, loading, reports and models."""
