"""Read-only analyses of the league tables: staging views, marts, dashboards and reports."""
