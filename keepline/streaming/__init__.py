"""Structured Streaming jobs that incrementally process new files in a source table's directory.

Each job processes the files added since its last run with the same ``output_dir``, then returns its full output.
If ``poll_interval`` is set, it runs continuously instead.
"""

from keepline.streaming.assistant import stream_audit_log, stream_privacy_blocks
from keepline.streaming.subscribers import stream_risk_alerts, stream_ticket_features

__all__ = [
    "stream_audit_log",
    "stream_privacy_blocks",
    "stream_risk_alerts",
    "stream_ticket_features",
]
