"""Streaming jobs that incrementally update result tables as sales files arrive.

Sale lines can arrive months late and must still be counted, so none of these jobs sets a watermark.
"""
