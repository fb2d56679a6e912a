"""End-to-end reports.

Every report function takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir`` and returns a DataFrame.  Reports that publish a
result write it under the session's work folder (see
``countertrends.session``) and return what was written, read back.
"""
