"""Structured Streaming jobs that incrementally update warehouse tables as deliveries arrive.

None of the jobs uses a watermark. Lateness is measured against each row's report date, and with a watermark
a single future-dated row could cause subsequent valid rows to be dropped.
"""
