"""DataFrame operators: staging, marts, data checks, reports and analytics."""
