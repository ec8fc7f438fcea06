"""Structured Streaming jobs that incrementally update tables as files arrive.

Source records can arrive days late and must still be processed, so no job sets a watermark.
"""
