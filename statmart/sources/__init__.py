"""Sources: the landing zone tables and the download log."""

from statmart.sources.deliveries import (
    EXPECTED_FILES,
    check_missing_inputs,
    current_files,
    fetch_outcomes,
    late_landings,
    successful_fetches,
)
from statmart.sources.landing import Landing, read_landing, read_stream

__all__ = [
    "EXPECTED_FILES",
    "Landing",
    "check_missing_inputs",
    "current_files",
    "fetch_outcomes",
    "late_landings",
    "read_landing",
    "read_stream",
    "successful_fetches",
]
