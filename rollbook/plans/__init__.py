"""Feed loads, reporting views and analytics reports.

Each feed module has pure batch builders (raw DataFrame in, warehouse-shaped
DataFrame out, no I/O) and a `load_*` function that validates the batches,
writes them through the table store and audits the run.
"""
