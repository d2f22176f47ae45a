"""Jobs that write to a warehouse. Each can be interrupted at any point and safely rerun.

Functions that take ``(spark, data_dir, location)`` run one job on a folder of input tables and return
the stored data. Without a ``location`` they use a new scratch warehouse.
"""
