"""Multi-step batch jobs: view refresh, serving and reconcile views, size-checked joins."""
