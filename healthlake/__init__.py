"""healthlake: a Spark engine for coded, multi-year telephone health survey extracts.

It stages yearly extracts, models them into typed respondent entities,
cleanses coded answers, checks keys and codebook domains, and produces
grouped statistics, stored views and state-to-state comparisons, all with
built-in DataFrame and Spark SQL operations.
"""

__version__ = "0.1.0"
