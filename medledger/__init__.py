"""medledger: a Spark-native healthcare revenue pipeline.

Raw medical-record extracts from several hospitals, payor claim files and
three public code lists (diagnoses, procedures, provider registry) are
landed in bronze, conformed and quality-flagged in silver with type-2
history, and published as a star schema in gold. Every step is a
DataFrame transform, so Catalyst plans it and the cluster runs it.
"""

from medledger.session import build_session, work_root

__all__ = ["build_session", "work_root"]
