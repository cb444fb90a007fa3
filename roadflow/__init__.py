"""roadflow: road-network and traffic-count analytics as Spark jobs.

Subpackages: ``sources`` (raw tables, API pages, stand-in rows), ``functions``
(column expressions for text, numbers, WKT, geometry and reprojection),
``operators`` (staging, marts, reports, checks, spatial operators), ``plans``
(end-to-end jobs) and ``streaming`` (incremental and streaming upkeep).
"""
