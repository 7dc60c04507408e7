"""Structured Streaming jobs that keep tables up to date as files arrive.

None uses a watermark: reviews and pages may arrive years late and must still be included. Results
do not depend on arrival order, batch sizes or restarts.
"""
