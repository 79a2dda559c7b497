"""Streaming jobs that keep stored tables up to date.

Data can arrive weeks late, so no job uses a watermark or drops late rows. Every job produces the
same tables regardless of arrival order, batch size or restarts.
"""
