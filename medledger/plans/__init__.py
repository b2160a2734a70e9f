"""Pipelines and jobs: entities, bronze, silver, gold, mart, audits and the end-to-end refresh."""
