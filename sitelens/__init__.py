"""sitelens: web-traffic analytics as PySpark jobs.

Loads page, event and audience report payloads into day-partitioned raw
tables, checks them, builds staging models and fact tables, and answers the
dashboard and hit-level questions of a small business site. Runnable jobs live
in :mod:`sitelens.plans`; ``python -m sitelens --list`` names them.
"""

__version__ = "0.1.0"
