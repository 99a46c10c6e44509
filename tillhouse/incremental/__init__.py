"""Incrementally update stored tables with batches of new, redelivered and corrected orders.

Every table ingests its order history through ``load``, which is a no-op once loaded, and then
raw messages through ``update``. ``read`` returns the stored rows.
"""
