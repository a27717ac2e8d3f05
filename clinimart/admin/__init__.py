"""Admin console reports: user activity, the audit feed and home page metrics."""
