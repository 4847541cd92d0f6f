"""Pipeline jobs that read inputs and publish warehouse tables. All jobs are safe to rerun."""
