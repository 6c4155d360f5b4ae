"""End-to-end scheduled jobs: loading exports, refreshing the warehouse and publishing its reports."""
