"""The library's queries and jobs, organised by domain.

In each domain, ``queries`` holds the entry points that take ``(spark, data_dir)``, and the other
modules implement the same logic as DataFrame functions. ``queries_sql`` holds reference SQL for
the exact results, which the tests run on another engine for comparison.
"""
