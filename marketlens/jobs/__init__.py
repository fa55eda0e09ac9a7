"""Batch jobs that write tables.

Each job takes the path of its target store. If omitted, the job performs a dry run by writing to a
new store in the cluster's shared folder. Results are read back from the written output.
"""
