"""Composite jobs: the default run, the persona run, history jobs and the query catalog."""
