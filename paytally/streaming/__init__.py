"""Streaming jobs that keep the table store up to date between settlements.

Amounts must be counted however late they arrive, so no stream uses a watermark or drops late data.
"""
