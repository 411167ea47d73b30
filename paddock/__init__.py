"""Batch analytics for motor-racing results on Apache Spark.

Dated deliveries of eight feeds are loaded into typed, race-partitioned tables with
lineage, replacing only the races each delivery carries; presentation tables (wide
results, season standings, a top-ten score table) are refreshed for the seasons a
delivery touches, and analyses answer who dominated a period.
"""
