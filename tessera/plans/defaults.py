"""Default parameters of the jobs: the report period and the load time they run with."""

import datetime as dt

# Load time stamped on staging and vault rows when a job is not given one.
LOAD_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
# Report date: the income report covers the month before it, the age mart counts years up to it.
AS_OF = dt.date(2025, 1, 1)
REPORT_YEAR, REPORT_MONTH = 2024, 12
# Watermark used by the change readers when none is given.
LOG_WATERMARK = dt.datetime(2024, 1, 15, 0, 0, 0)
DOCUMENT_WATERMARK = dt.datetime(2024, 7, 1, 0, 0, 0)
