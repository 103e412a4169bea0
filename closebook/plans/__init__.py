"""Jobs and reports, organized by business area.

Entry points take ``(spark, data_dir)``, read a directory of source tables and write any output to a
temporary lake. They delegate to functions in the same module that operate on DataFrames or a ``Lake``.
"""
