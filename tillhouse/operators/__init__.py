"""Batch analytics implemented as DataFrame transformations.

``rules`` and ``audits`` operate on raw inputs, including duplicate rows and cancelled orders. The reports in the
other modules deduplicate their inputs first and, unless stated otherwise, use only valid orders.
"""
