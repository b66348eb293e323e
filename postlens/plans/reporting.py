"""Logging of job reports to the ``postlens`` logger."""

import logging
from typing import TypeVar

Report = TypeVar("Report")

_LOG = logging.getLogger("postlens")


def log_report(report: Report) -> Report:
    """Log a report and return it unchanged."""
    _LOG.info("%s", report)
    return report
