"""tripyard: a Spark warehouse of city taxi and for-hire trip records.

Normalises the four monthly trip feeds into two partitioned fact tables with
zone and weather dimensions, a quarantine and a load ledger, and offers
reports, audits, estimates, models and streaming jobs over them.  Jobs live in
:mod:`tripyard.plans` and :mod:`tripyard.streaming`; ``python -m tripyard``
runs them from the command line.
"""
