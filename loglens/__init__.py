"""loglens: security-log analytics on Apache Spark.

Raw SSH, firewall and web-server log lines become typed DataFrames; detectors
for brute-force logins, port scans, coordinated attacks, SQL injection and
attack tools run on them as ordinary Spark aggregations, windows and joins.
Live JSON events are monitored with Structured Streaming.

Every operator is a function from DataFrame(s) to a DataFrame, so the same
code runs on a laptop and on a large cluster; input/output lives in
``loglens.sources`` and whole jobs in ``loglens.plans``.
"""

__version__ = "0.1.0"
