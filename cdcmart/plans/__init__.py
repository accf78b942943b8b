"""Query plans: marts, analytics, data checks and change-log analysis, as DataFrame jobs."""
